"""Compute reports and predictions by name and write them to a store."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from pannier.models.demand import station_demand_forecast
from pannier.models.destination import destination_prediction
from pannier.reports import (
    activity,
    demand,
    fleet,
    hires,
    parking,
    revenue,
    riders,
    rides,
    stations,
)
from pannier.sources.stores import Store
from pannier.sources.tables import Tables
from pannier.warehouse.quality import profile_trip_columns

REPORTS = {
    report.__name__: report
    for report in (
        activity.active_riders,
        activity.rider_journeys,
        activity.rider_retention,
        demand.area_rollup,
        demand.weather_demand,
        demand.weekday_hour_profile,
        destination_prediction,
        fleet.bike_daily_use,
        fleet.bike_relocations,
        fleet.faults_by_component,
        fleet.idle_bikes,
        fleet.peak_hires,
        hires.hires_from_lock_messages,
        parking.nearest_station,
        parking.parking_by_geohash,
        parking.stray_parking_hotspots,
        profile_trip_columns,
        revenue.fare_payment_mismatches,
        revenue.revenue_by_plan,
        riders.referral_roots,
        riders.rider_value_scores,
        rides.approx_duration_percentiles,
        rides.duration_percentiles,
        rides.track_distances,
        station_demand_forecast,
        stations.approx_distinct_riders,
        stations.station_flow_rank,
        stations.station_hourly_flow,
        stations.station_stock_needs,
        stations.top_routes,
    )
}


def publish_reports(
    spark: SparkSession, tables: Tables, sink: Store, report_names: Iterable[str]
) -> dict[str, int]:
    """Overwrite each named report's table in the sink and return the row counts by report name."""
    row_counts = {}
    for name in report_names:
        table = sink.table(name)
        table.write(REPORTS[name](spark, tables), "overwrite")
        row_counts[name] = table.count(spark)
    return row_counts
