"""Trip demand reports by area, time and weather."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    explode,
    get,
    grouping_id,
    hour,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    try_divide,
    weekday,
    when,
)

from pannier.functions.times import date_of, seconds_between, time_bucket
from pannier.functions.values import sum_amounts
from pannier.reports.common import with_start_station
from pannier.sources.tables import Tables, distinct_trips, read_table

HOUR = timedelta(hours=1)
MAX_READING_AGE = timedelta(hours=2)


def area_rollup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate trips, distinct riders and fares by start station, with district and city subtotals and a grand total.

    Within each area, a rider is counted only at their first station in sort order. This makes the distinct counts
    additive, so the rollup, which expands each row into four, gets one row per station instead of one per station
    and rider.
    """
    # Pre-aggregate before repartitioning by rider to limit skew: each rider has at most one row per station.
    # Join city and district after the shuffle to keep the shuffled rows narrow.
    rider_station_totals = (
        distinct_trips(spark, tables, "start_station_id", "rider_id", "fare")
        .groupBy("start_station_id", "rider_id")
        .agg(count("*").alias("trips"), F.sum("fare").alias("fare"))
        .repartition("rider_id")
    )
    rider_window = Window.partitionBy("rider_id").orderBy(
        "city", "district", "station_id"
    )
    is_first_overall = row_number().over(rider_window) == 1
    is_first_in_city = is_first_overall | ~lag("city").over(rider_window).eqNullSafe(
        col("city")
    )
    is_first_in_district = is_first_in_city | ~lag("district").over(
        rider_window
    ).eqNullSafe(col("district"))
    rider_id_cols = {
        "station_riders": col("rider_id"),
        "district_riders": when(is_first_in_district, col("rider_id")),
        "city_riders": when(is_first_in_city, col("rider_id")),
        "total_riders": when(is_first_overall, col("rider_id")),
    }
    station_totals = (
        with_start_station(rider_station_totals, tables, "city", "district")
        .withColumnRenamed("start_station_id", "station_id")
        .withColumns(rider_id_cols)
        .groupBy("city", "district", "station_id")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("fare").alias("fare"),
            *(count(c).alias(c) for c in rider_id_cols)
        )
    )
    rollup_level = bit_count(grouping_id())
    return (
        station_totals.rollup("city", "district", "station_id")
        .agg(
            get(lit(["station", "district", "city", "total"]), rollup_level).alias(
                "area_level"
            ),
            F.sum("trips").alias("trips"),
            get(array(*map(F.sum, rider_id_cols)), rollup_level).alias("riders"),
            sum_amounts("fare").alias("total_fare"),
        )
        .select(
            "area_level",
            "city",
            "district",
            "station_id",
            "trips",
            "riders",
            "total_fare",
        )
    )


AREA_ROLLUP_SQL = """
SELECT CASE grouping(city, district, start_station_id)
           WHEN 0 THEN 'station' WHEN 1 THEN 'district' WHEN 3 THEN 'city' ELSE 'total' END AS area_level,
       city, district, start_station_id AS station_id, count(*) AS trips, count(DISTINCT rider_id) AS riders,
       coalesce(sum(fare), 0)::DECIMAL(18, 2) AS total_fare
FROM (SELECT DISTINCT * FROM trips) LEFT JOIN stations ON stations.station_id = start_station_id
GROUP BY ROLLUP (city, district, start_station_id)
HAVING count(*) > 0
"""


def weekday_hour_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return trip count, share of the city's trips and mean duration by city, weekday (1 is Monday) and hour."""
    trips = distinct_trips(
        spark,
        tables,
        "start_station_id",
        "started_at",
        "ended_at",
        where="started_at IS NOT NULL",
    )
    duration = when(
        col("ended_at") > col("started_at"), seconds_between("started_at", "ended_at")
    )
    city_share = col("trips") / F.sum("trips").over(Window.partitionBy("city"))
    return (
        with_start_station(trips, tables, "city")
        .withColumns(
            {
                "weekday": weekday(date_of("started_at")) + 1,
                "hour_of_day": hour("started_at"),
            }
        )
        .groupBy("city", "weekday", "hour_of_day")
        .agg(count("*").alias("trips"), avg(duration).alias("mean_duration_s"))
        .select(
            "city",
            "weekday",
            "hour_of_day",
            "trips",
            city_share.alias("city_share"),
            "mean_duration_s",
        )
    )


WEEKDAY_HOUR_PROFILE_SQL = """
SELECT city, isodow(started_at)::INT AS weekday, hour(started_at)::INT AS hour_of_day, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS city_share,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) FILTER (ended_at > started_at) AS mean_duration_s
FROM (SELECT DISTINCT * FROM trips) LEFT JOIN stations ON station_id = start_station_id
WHERE started_at IS NOT NULL
GROUP BY 1, 2, 3
"""


def weather_demand(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count trips by city and sky condition, using the latest reading in the two hours before each trip started.

    Each reading is exploded into the hourly buckets in which it may be valid. This turns the as-of join into an
    equi-join on city and hour, which avoids sorting the trips.
    """
    observed_at = col("observed_at")
    started_at = col("started_at")
    hour_buckets = sequence(
        time_bucket(observed_at, HOUR), time_bucket(observed_at + MAX_READING_AGE, HOUR)
    )
    reading_window = Window.partitionBy("reading_city", "hour").orderBy(
        "observed_at", "reading_id"
    )
    readings = (
        read_table(spark, tables, "weather_readings")
        .selectExpr("city AS reading_city", "reading_id", "observed_at", "sky")
        .withColumn("hour", explode(hour_buckets))
        .withColumn("replaced_at", lead("observed_at").over(reading_window))
    )
    join_condition = (
        (col("city") == col("reading_city"))
        & (time_bucket(started_at, HOUR) == col("hour"))
        & started_at.between(observed_at, observed_at + MAX_READING_AGE)
        & (col("replaced_at").isNull() | (started_at < col("replaced_at")))
    )
    trips = distinct_trips(
        spark, tables, "start_station_id", "started_at", where="started_at IS NOT NULL"
    )
    return (
        with_start_station(trips, tables, "city")
        .where("city IS NOT NULL")
        .join(readings, join_condition, "left")
        .groupBy("city", "sky")
        .agg(
            count("*").alias("trips"),
            count_distinct("reading_id").alias("readings"),
            try_divide(count("reading_id"), count_distinct("reading_id")).alias(
                "trips_per_reading"
            ),
        )
    )


WEATHER_DEMAND_SQL = """
WITH matched AS (
    SELECT s.city, w.sky, w.reading_id
    FROM (SELECT DISTINCT * FROM trips) t
    JOIN stations s ON s.station_id = t.start_station_id
    LEFT JOIN weather_readings w
        ON w.city = s.city AND w.observed_at BETWEEN t.started_at - INTERVAL 2 HOUR AND t.started_at
    WHERE t.started_at IS NOT NULL AND s.city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY w.observed_at DESC, w.reading_id DESC) = 1
)
SELECT city, sky, count(*) AS trips, count(DISTINCT reading_id) AS readings,
       count(reading_id) / nullif(count(DISTINCT reading_id), 0) AS trips_per_reading
FROM matched
GROUP BY city, sky
"""
