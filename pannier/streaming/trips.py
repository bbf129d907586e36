"""Streaming jobs for Parquet files of trips, which may be duplicated or arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery

from pannier.functions.times import time_bucket
from pannier.functions.values import sum_amounts
from pannier.operators.lookup import lookup
from pannier.operators.merge import KeyedTable
from pannier.sources.tables import SCHEMAS
from pannier.streaming.inbox import Inbox, deduplicate_stream


def stream_trips_to_table(
    spark: SparkSession, inbox: Inbox, table: str
) -> StreamingQuery:
    """Start a query that appends trips to ``table``, keeping the first row for each ``trip_id``."""
    return inbox.append_to(
        deduplicate_stream(inbox.read(spark, SCHEMAS["trips"], "parquet"), "trip_id"),
        table,
    )


def departures_table(name: str) -> KeyedTable:
    """Return the dashboard's departures table. A window's count only increases, so its max row is the latest."""
    return KeyedTable(
        name,
        ("city", "district", "window_start"),
        time_bucket("window_start", timedelta(weeks=4)),
    )


def stream_district_departures(
    spark: SparkSession, inbox: Inbox, stations: DataFrame, table: str
) -> StreamingQuery:
    """Start upserting departures and fares per district into ``table``, in 1-hour windows sliding every 30 minutes.

    Late trips are never dropped: both of a trip's windows are updated and merged into the table again.
    """
    trips = inbox.read(spark, SCHEMAS["trips"], "parquet").where(
        "started_at IS NOT NULL"
    )
    trips = trips.selectExpr(
        "trip_id", "start_station_id AS station_id", "started_at", "fare"
    )
    departures = (
        lookup(
            deduplicate_stream(trips, "trip_id"),
            stations.select("station_id", "city", "district"),
            "station_id",
        )
        .groupBy("city", "district", window("started_at", "1 hour", "30 minutes"))
        .agg(count("*").alias("departures"), sum_amounts("fare").alias("total_fare"))
        .selectExpr(
            "city",
            "district",
            "window.start AS window_start",
            "departures",
            "total_fare",
        )
    )
    return inbox.merge_into(departures, departures_table(table))
