"""Data quality checks for newly loaded trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from pannier.operators.audit import profile_columns
from pannier.operators.lookup import lookup
from pannier.operators.quarantine import get_quarantine_table_name, read_with_quarantine
from pannier.sources.stores import WarehouseTable
from pannier.sources.tables import Tables, read_table
from pannier.workspace import materialize, create_scratch_database

# Maps each foreign key column of a trip to its dimension table and that table's primary key.
FOREIGN_KEYS = {
    "rider_id": ("riders", "rider_id"),
    "bike_id": ("bikes", "bike_id"),
    "start_station_id": ("stations", "station_id"),
    "end_station_id": ("stations", "station_id"),
}


def validate_trips(
    spark: SparkSession, tables: Tables, database: str | None = None
) -> DataFrame:
    """Store each trip once in ``clean_trips`` or, with the first rule that it breaks, in ``clean_trips_quarantine``.

    Each call judges all trips and replaces both tables, the clean one last. Returns ``trip_id``, ``verdict`` and
    ``copies``, the number of input rows that held the trip.
    """
    trips = read_table(spark, tables, "trips")
    deduped_df = trips.groupBy(*trips.columns).agg(count("*").alias("copies"))
    for column, (dim_table, key) in FOREIGN_KEYS.items():
        dim_df = read_table(spark, tables, dim_table).select(
            col(key).alias(column), lit(True).alias(f"known_{column}")
        )
        deduped_df = lookup(deduped_df, dim_df, column, census=trips)
    validated_df = materialize(
        deduped_df.select(*trips.columns, "copies", _verdict().alias("verdict"))
    )

    table_name = (
        f"{database or create_scratch_database(spark, 'validation')}.clean_trips"
    )
    WarehouseTable(get_quarantine_table_name(table_name)).write(
        validated_df.where("verdict <> 'ok'"), "overwrite"
    )
    WarehouseTable(table_name).write(
        validated_df.where("verdict = 'ok'").drop("verdict"), "overwrite"
    )
    return (
        read_with_quarantine(spark, table_name)
        .select("trip_id", "verdict", "copies")
        .fillna({"verdict": "ok"})
    )


def _verdict() -> Column:
    def violates_foreign_key(column: str) -> Column:
        return col(column).isNotNull() & col(f"known_{column}").isNull()

    return (
        when(col("started_at").isNull() | col("ended_at").isNull(), "missing_time")
        .when(col("ended_at") < col("started_at"), "ends_before_start")
        .when(col("fare") < 0, "negative_fare")
        .when(violates_foreign_key("rider_id"), "unknown_rider")
        .when(violates_foreign_key("bike_id"), "unknown_bike")
        .when(
            violates_foreign_key("start_station_id")
            | violates_foreign_key("end_station_id"),
            "unknown_station",
        )
        .otherwise("ok")
    )


TRIP_VERDICTS_SQL = """
SELECT trip_id,
       CASE WHEN started_at IS NULL OR ended_at IS NULL THEN 'missing_time'
            WHEN ended_at < started_at THEN 'ends_before_start'
            WHEN fare < 0 THEN 'negative_fare'
            WHEN rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders) THEN 'unknown_rider'
            WHEN bike_id IS NOT NULL AND bike_id NOT IN (SELECT bike_id FROM bikes) THEN 'unknown_bike'
            WHEN start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM stations)
              OR end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT station_id FROM stations)
                THEN 'unknown_station'
            ELSE 'ok' END AS verdict,
       copies
FROM (SELECT *, count(*) AS copies FROM trips GROUP BY ALL)
"""


def profile_trip_columns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the row count, null count, distinct count and most frequent value's count for each trip column."""
    return profile_columns(read_table(spark, tables, "trips"))


TRIP_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS distinct_count,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM trips GROUP BY {column})) AS top_count
    FROM trips
    """
    for column in """trip_id rider_id bike_id start_station_id end_station_id started_at ended_at end_lat end_lon
                     fare channel received_at""".split()
)
