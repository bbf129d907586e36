"""Fleet reports: bike utilization, relocations and repairs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from pannier.functions.times import (
    MICROS_PER_SECOND,
    date_of,
    micros_between,
    midnight,
    seconds_between,
)
from pannier.functions.values import clean_label
from pannier.operators.lookup import lookup
from pannier.operators.merge import get_max_row_per_key
from pannier.operators.timeline import (
    KeyedTimelines,
    running_total_range,
    merge_intervals,
)
from pannier.reports.common import with_start_station
from pannier.sources.tables import Tables, distinct_trips, read_table

# Longer hires are excluded from bike utilization because they indicate a lock that never reported the trip's end.
MAX_TRIP_DURATION = timedelta(days=7)


def _split_trips_by_day(
    spark: SparkSession, tables: Tables, column: str, condition: Column
) -> DataFrame:
    """Split positive-duration trips matching ``condition`` at midnight, into one segment per ``use_date``."""
    started_at = col("started_at")
    ended_at = col("ended_at")
    dates_covered = sequence(
        date_of(started_at), date_of(ended_at - timedelta(microseconds=1))
    )
    return (
        distinct_trips(
            spark,
            tables,
            column,
            "started_at",
            "ended_at",
            where=(ended_at > started_at) & condition,
        )
        .withColumn("use_date", explode(dates_covered))
        .withColumn("started_at", greatest(started_at, midnight("use_date")))
        .withColumn("ended_at", least(ended_at, midnight(date_add("use_date", 1))))
    )


def bike_daily_use(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each bike's daily trip count and seconds in use, excluding hires longer than seven days.

    Overlapping time is counted once, and a trip that spans midnight counts on each day.
    """
    is_valid = col("bike_id").isNotNull() & (
        col("ended_at") - col("started_at") <= MAX_TRIP_DURATION
    )
    segments = _split_trips_by_day(spark, tables, "bike_id", is_valid).withColumn(
        "trips", lit(1)
    )
    timelines = KeyedTimelines.of(
        segments,
        ["bike_id", "use_date"],
        ["started_at", "trip_id"],
        read_table(spark, tables, "trips"),
    )
    return (
        merge_intervals(timelines, "ended_at", sums=["trips"])
        .groupBy("bike_id", "use_date")
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum(micros_between("started_at", "ended_at")) / MICROS_PER_SECOND).alias(
                "busy_s"
            ),
        )
    )


BIKE_DAILY_USE_SQL = """
WITH pieces AS (
    SELECT bike_id, trip_id, day::DATE AS use_date,
           epoch_us(greatest(started_at, day)) AS since, epoch_us(least(ended_at, day + INTERVAL 1 DAY)) AS until
    FROM (
        SELECT DISTINCT *, unnest(range(started_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY)) AS day
        FROM trips
        WHERE bike_id IS NOT NULL AND ended_at > started_at AND ended_at <= started_at + INTERVAL 7 DAY
    )
)
SELECT bike_id, use_date, count(*) AS trips, sum(greatest(0, until - greatest(since, covered))) / 1e6 AS busy_s
FROM (
    SELECT *, max(until) OVER (PARTITION BY bike_id, use_date ORDER BY since, trip_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM pieces
)
GROUP BY bike_id, use_date
"""


def peak_hires(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return peak concurrent hires (the required fleet size) per day and start station city.

    A hire of any duration counts on every day it spans, because its bike is unavailable throughout.
    """
    deltas = "inline(array(struct(started_at AS time, 1 AS change), struct(ended_at AS time, -1 AS change)))"
    segments = with_start_station(
        _split_trips_by_day(spark, tables, "start_station_id", lit(True)),
        tables,
        "city",
    )
    concurrency = running_total_range(
        segments.selectExpr("city", "use_date", deltas),
        ["city", "use_date"],
        "time",
        "change",
    )
    return concurrency.selectExpr("city", "use_date", "highest AS peak_hires")


PEAK_HIRES_SQL = """
WITH hires AS (
    SELECT DISTINCT trip_id, city, started_at, ended_at,
           unnest(range(started_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY)) AS day
    FROM trips LEFT JOIN stations ON station_id = start_station_id
    WHERE ended_at > started_at
)
SELECT city, day::DATE AS use_date, max(under_way) AS peak_hires
FROM (
    SELECT a.city, a.day, a.trip_id, count(*) AS under_way
    FROM hires a JOIN hires b ON b.city IS NOT DISTINCT FROM a.city AND b.day = a.day
    WHERE b.started_at <= a.started_at AND a.started_at < b.ended_at
    GROUP BY ALL
)
GROUP BY ALL
"""


def bike_relocations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate relocations by station pair, inferred when a bike's start station differs from its last end station."""
    columns = (
        "bike_id",
        "start_station_id",
        "end_station_id",
        "started_at",
        "ended_at",
    )
    trips = distinct_trips(
        spark, tables, *columns, where="bike_id IS NOT NULL AND started_at IS NOT NULL"
    )
    return (
        KeyedTimelines.of(
            trips,
            ["bike_id"],
            ["started_at", "trip_id"],
            census=read_table(spark, tables, "trips"),
        )
        .with_previous("previous", struct("end_station_id", "ended_at"))
        .rows()
        .where(
            "previous.end_station_id <> start_station_id AND previous.ended_at <= started_at"
        )
        .groupBy(
            expr("previous.end_station_id AS from_station_id"),
            expr("start_station_id AS to_station_id"),
        )
        .agg(
            count("*").alias("relocations"),
            count_distinct("bike_id").alias("bikes"),
            avg(seconds_between("previous.ended_at", "started_at")).alias("mean_gap_s"),
        )
    )


BIKE_RELOCATIONS_SQL = """
SELECT left_at AS from_station_id, start_station_id AS to_station_id, count(*) AS relocations,
       count(DISTINCT bike_id) AS bikes, avg((epoch_us(started_at) - epoch_us(left_since)) / 1e6) AS mean_gap_s
FROM (
    SELECT *, lag(end_station_id) OVER hires AS left_at, lag(ended_at) OVER hires AS left_since
    FROM (SELECT DISTINCT * FROM trips WHERE bike_id IS NOT NULL AND started_at IS NOT NULL)
    WINDOW hires AS (PARTITION BY bike_id ORDER BY started_at, trip_id)
)
WHERE left_at <> start_station_id AND left_since <= started_at
GROUP BY 1, 2
"""


def idle_bikes(
    spark: SparkSession, tables: Tables, idle_for: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return in-service bikes with no hire within ``idle_for`` of the latest trip start, and their last station."""
    trips = read_table(spark, tables, "trips").where("started_at IS NOT NULL")
    report_time = trips.select(F.max("started_at")).scalar()
    last_trips = get_max_row_per_key(
        trips.select("bike_id", "started_at", "trip_id", "end_station_id"), ["bike_id"]
    )
    return (
        read_table(spark, tables, "bikes")
        .where("retired_on IS NULL")
        .join(last_trips, "bike_id", "left")
        .where(
            col("started_at").isNull() | (col("started_at") <= report_time - idle_for)
        )
        .selectExpr(
            "bike_id",
            "city",
            "started_at AS last_started_at",
            "end_station_id AS last_station_id",
        )
    )


IDLE_BIKES_SQL = """
SELECT bike_id, city, started_at AS last_started_at, end_station_id AS last_station_id
FROM bikes
LEFT JOIN (
    SELECT * FROM trips WHERE started_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY started_at DESC, trip_id DESC) = 1
) USING (bike_id)
WHERE retired_on IS NULL AND (started_at > (SELECT max(started_at) FROM trips) - INTERVAL 7 DAY) IS NOT TRUE
"""


def faults_by_component(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return total and open fault reports and mean repair hours per bike model and component (null if unspecified)."""
    reports = lookup(
        read_table(spark, tables, "fault_reports").drop("spot", "remark"),
        read_table(spark, tables, "bikes").select("bike_id", "model"),
        "bike_id",
    )
    components = array_distinct(array_compact(transform("components", clean_label)))
    repair_s = when(
        col("fixed_at") >= col("reported_at"),
        seconds_between("reported_at", "fixed_at"),
    )
    return (
        reports.withColumn("component", explode_outer(components))
        .groupBy("model", "component")
        .agg(
            count("*").alias("reports"),
            count_if(col("fixed_at").isNull()).alias("open_reports"),
            (avg(repair_s) / 3600).alias("mean_repair_h"),
        )
    )


FAULTS_BY_COMPONENT_SQL = """
WITH named AS (
    SELECT DISTINCT report_id,
           translate(trim(unnest(components), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS part
    FROM fault_reports
)
SELECT model, part AS component, count(*) AS reports, count(*) FILTER (fixed_at IS NULL) AS open_reports,
       avg((epoch_us(fixed_at) - epoch_us(reported_at)) / 3.6e9) FILTER (fixed_at >= reported_at) AS mean_repair_h
FROM fault_reports LEFT JOIN bikes USING (bike_id) LEFT JOIN (SELECT * FROM named WHERE part <> '') USING (report_id)
GROUP BY 1, 2
"""
