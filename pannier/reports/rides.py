"""Trip duration and distance reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    percentile_approx,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from pannier.functions.geo import great_circle_m, is_valid_position
from pannier.functions.times import date_of, seconds_between
from pannier.operators.percentiles import exact_percentiles
from pannier.reports.common import with_start_station
from pannier.sources.tables import Tables, distinct_trips, read_table
from pannier.workspace import materialize

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def _read_trips_with_duration(
    spark: SparkSession, tables: Tables, *columns: Column | str
) -> DataFrame:
    duration = seconds_between("started_at", "ended_at").alias("duration_s")
    return distinct_trips(
        spark, tables, duration, *columns, where="ended_at > started_at"
    )


def duration_percentiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the exact p50, p90 and p99 of positive trip durations per start station, in seconds."""
    trips = materialize(_read_trips_with_duration(spark, tables, "start_station_id"))
    percentiles = exact_percentiles(
        trips, "start_station_id", "duration_s", (50, 90, 99)
    )
    return percentiles.selectExpr(
        "start_station_id",
        "size AS trips",
        "p50 AS p50_s",
        "p90 AS p90_s",
        "p99 AS p99_s",
    )


DURATION_PERCENTILES_SQL = """
SELECT start_station_id, n AS trips,
       sorted[(50 * n + 99) // 100] AS p50_s, sorted[(90 * n + 99) // 100] AS p90_s,
       sorted[(99 * n + 99) // 100] AS p99_s
FROM (
    SELECT start_station_id, count(*) AS n, list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) / 1e6)) AS sorted
    FROM (SELECT DISTINCT * FROM trips)
    WHERE ended_at > started_at
    GROUP BY start_station_id
)
"""


def approx_duration_percentiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the approximate p50 and p95 of positive trip durations per city and day, in seconds."""
    trips = _read_trips_with_duration(
        spark, tables, "start_station_id", date_of("started_at").alias("trip_date")
    )
    return (
        with_start_station(trips, tables, "city")
        .groupBy("city", "trip_date")
        .agg(
            count("*").alias("trips"),
            percentile_approx("duration_s", [0.5, 0.95], PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .selectExpr(
            "city",
            "trip_date",
            "trips",
            "estimates[0] AS p50_s",
            "estimates[1] AS p95_s",
        )
    )


def track_distances(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each track's path length and start-to-end distance in metres, using its valid points in time order.

    Distances are computed before deduplication, so only the results are shuffled.
    """

    def distance(start: Column, end: Column) -> Column:
        return great_circle_m(start["lat"], start["lon"], end["lat"], end["lon"])

    def to_sortable_point(point: Column, index: Column) -> Column:
        is_valid = point["sec"].isNotNull() & is_valid_position(
            point["lat"], point["lon"]
        )
        return when(
            is_valid,
            struct(
                point["sec"],
                index,
                point["lat"].alias("lat"),
                point["lon"].alias("lon"),
            ),
        )

    route = col("route")
    n_points = col("points_used")
    leg_lengths = zip_with(
        F.slice(route, 1, n_points - 1), F.slice(route, 2, n_points - 1), distance
    )
    return (
        read_table(spark, tables, "trip_tracks")
        .withColumn(
            "route", sort_array(array_compact(transform("points", to_sortable_point)))
        )
        .withColumn("points_used", coalesce(array_size(route), lit(0)))
        .select(
            "trip_id",
            "points_used",
            when(n_points > 1, aggregate(leg_lengths, lit(0.0), lambda acc, x: acc + x))
            .otherwise(0.0)
            .alias("ridden_m"),
            when(n_points > 1, distance(get(route, 0), get(route, n_points - 1)))
            .otherwise(0.0)
            .alias("direct_m"),
        )
        .distinct()
    )


TRACK_DISTANCES_SQL = """
WITH tracks AS (SELECT DISTINCT * FROM trip_tracks),
usable AS (
    SELECT trip_id, radians(p.lat) AS lat, radians(p.lon) AS lon, count(*) OVER (PARTITION BY trip_id) AS n,
           row_number() OVER (PARTITION BY trip_id ORDER BY p.sec, place) AS i
    FROM (SELECT trip_id, unnest(points) AS p, generate_subscripts(points, 1) AS place FROM tracks)
    WHERE p.sec IS NOT NULL AND abs(p.lat) <= 90 AND abs(p.lon) <= 180
),
legs AS (
    SELECT a.trip_id, a.kind, 2 * 6371000 * asin(sqrt(least(1,
               sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))) AS metres
    FROM (SELECT *, 'ridden' AS kind, i + 1 AS goal FROM usable
          UNION ALL SELECT *, 'direct', n FROM usable WHERE i = 1) a
    JOIN usable b ON b.trip_id = a.trip_id AND b.i = a.goal
)
SELECT trip_id, (SELECT count(*) FROM usable WHERE trip_id = t.trip_id)::INT AS points_used,
       (SELECT coalesce(sum(metres), 0) FROM legs WHERE trip_id = t.trip_id AND kind = 'ridden') AS ridden_m,
       (SELECT coalesce(sum(metres), 0) FROM legs WHERE trip_id = t.trip_id AND kind = 'direct') AS direct_m
FROM tracks t
"""
