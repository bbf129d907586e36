"""Test each SQL-expressible job against its DuckDB reference query on typical, edge-case and empty tables."""

import pytest

from pannier.operators import skew
from pannier.plans import summaries
from pannier.reports import (
    activity,
    demand,
    fleet,
    parking,
    revenue,
    riders,
    rides,
    stations,
)
from pannier.warehouse import quality, trips
from pannier.warehouse import riders as history
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    activity.active_riders: activity.ACTIVE_RIDERS_SQL,
    activity.rider_journeys: activity.RIDER_JOURNEYS_SQL,
    activity.rider_retention: activity.RIDER_RETENTION_SQL,
    demand.area_rollup: demand.AREA_ROLLUP_SQL,
    demand.weather_demand: demand.WEATHER_DEMAND_SQL,
    demand.weekday_hour_profile: demand.WEEKDAY_HOUR_PROFILE_SQL,
    fleet.bike_daily_use: fleet.BIKE_DAILY_USE_SQL,
    fleet.bike_relocations: fleet.BIKE_RELOCATIONS_SQL,
    fleet.faults_by_component: fleet.FAULTS_BY_COMPONENT_SQL,
    fleet.idle_bikes: fleet.IDLE_BIKES_SQL,
    fleet.peak_hires: fleet.PEAK_HIRES_SQL,
    history.rider_plan_history: history.RIDER_PLAN_HISTORY_SQL,
    parking.nearest_station: parking.NEAREST_STATION_SQL,
    parking.parking_by_geohash: parking.PARKING_BY_GEOHASH_SQL,
    quality.profile_trip_columns: quality.TRIP_COLUMN_PROFILE_SQL,
    quality.validate_trips: quality.TRIP_VERDICTS_SQL,
    revenue.fare_payment_mismatches: revenue.FARE_PAYMENT_MISMATCHES_SQL,
    revenue.revenue_by_plan: revenue.REVENUE_BY_PLAN_SQL,
    riders.referral_roots: riders.REFERRAL_ROOTS_SQL,
    riders.rider_value_scores: riders.RIDER_VALUE_SCORES_SQL,
    rides.duration_percentiles: rides.DURATION_PERCENTILES_SQL,
    rides.track_distances: rides.TRACK_DISTANCES_SQL,
    stations.station_hourly_flow: stations.STATION_HOURLY_FLOW_SQL,
    stations.station_stock_needs: stations.STATION_STOCK_NEEDS_SQL,
    stations.top_routes: stations.TOP_ROUTES_SQL,
    summaries.daily_amounts: summaries.DAILY_AMOUNTS_SQL,
    summaries.payment_ledger: summaries.PAYMENT_LEDGER_SQL,
    summaries.payment_methods: summaries.PAYMENT_METHODS_SQL,
    summaries.rider_fare_mix: summaries.RIDER_FARE_MIX_SQL,
    summaries.trip_counts_with_repair: summaries.TRIP_COUNTS_WITH_REPAIR_SQL,
    trips.refresh_late_days: trips.REFRESHED_STATION_DAYS_SQL,
    trips.trip_detail_table: trips.TRIP_DETAILS_SQL,
}

SKEW_AWARE_JOBS = [
    activity.rider_journeys,
    demand.area_rollup,
    fleet.bike_daily_use,
    fleet.bike_relocations,
    fleet.faults_by_component,
    history.rider_plan_history,
    parking.nearest_station,
    quality.validate_trips,
    revenue.revenue_by_plan,
    riders.referral_roots,
    stations.top_routes,
    trips.trip_detail_table,
]


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables), REFERENCE_SQL_BY_JOB[job], tables)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("job", SKEW_AWARE_JOBS)
def test_job_matches_reference_sql_with_hot_keys_and_no_broadcasts(
    spark, odd_tables, monkeypatch, job
):
    monkeypatch.setattr(skew, "CENSUS_FRACTION", 1.0)
    assert_matches_sql(job(spark, odd_tables), REFERENCE_SQL_BY_JOB[job], odd_tables)
