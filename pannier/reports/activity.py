"""Rider activity reports: active rider counts, cohort retention and sessionization of trips into journeys."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from pannier.functions.times import date_of, week_start
from pannier.operators.timeline import KeyedTimelines, merge_intervals
from pannier.sources.tables import Tables, distinct_trips, read_table

ACTIVE_WINDOW_DAYS = (1, 7, 30)


def _active_periods(spark: SparkSession, tables: Tables, period: Column) -> DataFrame:
    """Return the distinct (rider, period) pairs with a trip. One row per period limits skew from busy riders."""
    trips = read_table(spark, tables, "trips").where(
        "rider_id IS NOT NULL AND started_at IS NOT NULL"
    )
    return trips.select("rider_id", period).distinct()


def active_riders(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return exact rolling 1-, 7- and 30-day distinct rider counts and new rider counts for each day with a trip.

    As of any date, a rider has exactly one latest active day. Attributing each rider to that day makes the distinct
    counts additive, so they can be pre-aggregated before rows are exploded over the 30-day window.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    rider_window = Window.partitionBy("rider_id").orderBy("active_on")
    days_as_latest = least(
        datediff(lead("active_on").over(rider_window), "active_on"),
        lit(max_window_days),
    )
    age, rider_count = col("age"), col("count")
    return (
        _active_periods(spark, tables, date_of("started_at").alias("active_on"))
        .withColumns(
            {
                "days": days_as_latest,
                "is_first": lag("active_on").over(rider_window).isNull(),
            }
        )
        .groupBy("active_on", "days", "is_first")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("active_on", age).alias("on_date"))
        .agg(
            *(
                F.sum(when(age < n, rider_count).otherwise(0)).alias(f"riders_{n}d")
                for n in ACTIVE_WINDOW_DAYS
            ),
            F.sum(when((age == 0) & col("is_first"), rider_count).otherwise(0)).alias(
                "new_riders"
            ),
        )
        .where("riders_1d > 0")
    )


ACTIVE_RIDERS_SQL = """
WITH active AS (
    SELECT DISTINCT rider_id, started_at::DATE AS day, min(started_at::DATE) OVER (PARTITION BY rider_id) AS first_day
    FROM trips
    WHERE rider_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT on_date, count(DISTINCT rider_id) FILTER (day = on_date) AS riders_1d,
       count(DISTINCT rider_id) FILTER (day > on_date - 7) AS riders_7d, count(DISTINCT rider_id) AS riders_30d,
       count(DISTINCT rider_id) FILTER (first_day = on_date) AS new_riders
FROM (SELECT DISTINCT day AS on_date FROM active) JOIN active ON day BETWEEN on_date - 29 AND on_date
GROUP BY on_date
"""


def rider_retention(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return weekly active riders and retention rates per cohort, defined by the week of a rider's first trip."""
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        _active_periods(spark, tables, week_start("started_at").alias("week"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("rider_id")))
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("riders"))
        .withColumn(
            "cohort_size",
            first("riders").over(Window.partitionBy("cohort_week").orderBy("week_no")),
        )
        .withColumn("retention", col("riders") / col("cohort_size"))
    )


RIDER_RETENTION_SQL = """
WITH weeks AS (
    SELECT rider_id, date_trunc('week', started_at)::DATE AS week FROM trips
    WHERE rider_id IS NOT NULL AND started_at IS NOT NULL
),
cohorts AS (
    SELECT rider_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY rider_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, count(DISTINCT rider_id) AS riders, cohort_size,
       count(DISTINCT rider_id) / cohort_size AS retention
FROM weeks JOIN cohorts USING (rider_id)
GROUP BY cohort_week, week_no, cohort_size
"""


def rider_journeys(
    spark: SparkSession,
    tables: Tables,
    longest_pause: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Sessionize trips per rider, merging those that overlap or are within ``longest_pause`` (e.g. a bike swap)."""
    is_valid = "rider_id IS NOT NULL AND ended_at >= started_at"
    trips = distinct_trips(
        spark, tables, "rider_id", "started_at", "ended_at", "fare", where=is_valid
    )
    trips = trips.withColumn("trips", lit(1))
    timelines = KeyedTimelines.of(
        trips,
        ["rider_id"],
        ["started_at", "trip_id"],
        census=read_table(spark, tables, "trips"),
    )
    journeys = merge_intervals(
        timelines, "ended_at", sums=["trips", "fare"], gap=longest_pause
    )
    total_fare = "CAST(coalesce(fare, 0) AS DECIMAL(18, 2)) AS total_fare"
    return journeys.selectExpr(
        "rider_id",
        "trip_id AS first_trip_id",
        "started_at",
        "ended_at",
        "trips",
        total_fare,
    )


RIDER_JOURNEYS_SQL = """
WITH marked AS (
    SELECT *, (started_at <= max(ended_at) OVER earlier + INTERVAL 15 MINUTE) IS NOT TRUE AS opens
    FROM (SELECT DISTINCT * FROM trips WHERE rider_id IS NOT NULL AND ended_at >= started_at)
    WINDOW earlier AS (PARTITION BY rider_id ORDER BY started_at, trip_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT rider_id, min(trip_id) FILTER (opens) AS first_trip_id, min(started_at) AS started_at,
       max(ended_at) AS ended_at, count(*) AS trips, coalesce(sum(fare), 0)::DECIMAL(18, 2) AS total_fare
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY rider_id ORDER BY started_at, trip_id) AS journey FROM marked)
GROUP BY rider_id, journey
"""
