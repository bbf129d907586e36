"""Schemas and readers for the bicycle hire service's tables and feeds."""

from pyspark.sql import Column, DataFrame, SparkSession

from pannier.sources.stores import Folder, Store

# A job's input source: a folder with one ``<table>.parquet`` per table, or any store.
Tables = str | Store

SCHEMAS = {
    "trips": """
        trip_id BIGINT, rider_id BIGINT, bike_id BIGINT, start_station_id BIGINT, end_station_id BIGINT,
        started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, end_lat DOUBLE, end_lon DOUBLE, fare DECIMAL(8,2),
        channel STRING, received_at TIMESTAMP_NTZ""",
    "trip_tracks": "trip_id BIGINT, points ARRAY<STRUCT<sec: INT, lat: DOUBLE, lon: DOUBLE>>",
    "payments": """
        payment_id BIGINT, trip_id BIGINT, paid_at TIMESTAMP_NTZ, amount DECIMAL(8,2), pay_method STRING,
        status STRING""",
    "riders": """
        rider_id BIGINT, display_name STRING, birth_year STRING, plan_name STRING, city STRING,
        registered_at TIMESTAMP_NTZ, referred_by BIGINT""",
    "rider_updates": """
        update_id BIGINT, rider_id BIGINT, op STRING, changed_at TIMESTAMP_NTZ, plan_name STRING, city STRING""",
    "bikes": "bike_id BIGINT, model STRING, city STRING, commissioned_on DATE, retired_on DATE",
    "fault_reports": """
        report_id BIGINT, bike_id BIGINT, reported_at TIMESTAMP_NTZ, fixed_at TIMESTAMP_NTZ,
        components ARRAY<STRING>, spot STRUCT<lat: DOUBLE, lon: DOUBLE>, remark STRING""",
    "stations": "station_id BIGINT, station_name STRING, city STRING, district STRING, lat DOUBLE, lon DOUBLE",
    "weather_readings": """
        reading_id BIGINT, city STRING, observed_at TIMESTAMP_NTZ, temp_c DOUBLE, rain_mm DOUBLE, sky STRING""",
    "job_entries": "entry_name STRING, is_folder BOOLEAN, body STRING",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
}

# Schema of a line in a nightly trip file. A correction resends the trip with a higher revision.
TRIP_LINE_SCHEMA = """
    trip_id BIGINT NOT NULL, revision INT NOT NULL, rider_id BIGINT, bike_id BIGINT, start_station_id BIGINT,
    end_station_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, fare DECIMAL(8,2), channel STRING"""

# Schema of a bike lock message.
LOCK_MESSAGE_SCHEMA = """
    msg_id BIGINT NOT NULL, bike_id BIGINT NOT NULL, ts TIMESTAMP_NTZ NOT NULL, kind STRING, battery INT,
    pos STRUCT<lat: DOUBLE, lon: DOUBLE>, alarms ARRAY<STRING>"""


def as_store(tables: Tables) -> Store:
    """Return ``tables`` as a ``Store``, treating a path as a folder of Parquet tables."""
    return (
        tables if isinstance(tables, Store) else Folder(str(tables), suffix=".parquet")
    )


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table. For a path, use the declared schema, if any, to avoid a schema inference job."""
    if isinstance(tables, Store) or name not in SCHEMAS:
        return as_store(tables).table(name).read(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables}/{name}.parquet")


def distinct_trips(
    spark: SparkSession,
    tables: Tables,
    *columns: Column | str,
    where: Column | str = "true",
) -> DataFrame:
    """Return ``trip_id`` and ``columns`` for the deduplicated trips that match ``where``.

    Rows that share a ``trip_id`` are exact duplicates, so filtering and projecting first gives the same result with a
    smaller shuffle. Partial aggregation removes duplicates within each task before the shuffle, regardless of skew.
    """
    return (
        read_table(spark, tables, "trips")
        .where(where)
        .select("trip_id", *columns)
        .distinct()
    )
