"""Reports on bike flow between stations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from pannier.functions.times import date_of, hour_start, month_start
from pannier.operators.pagerank import pagerank
from pannier.operators.timeline import running_total_range
from pannier.reports.common import filter_known_stations, read_station_lookup
from pannier.sources.tables import Tables, distinct_trips, read_table

# A theta sketch keeps the 2**12 lowest hashes: exact up to 4,096 riders, with a standard error of 1.6% above that.
SKETCH_SIZE_BITS = 12


def _read_station_movements(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return one row per departure or arrival with a non-null station and time; ``change`` is the inventory delta."""
    departure = (
        "struct(start_station_id AS station_id, started_at AS moved_at, -1 AS change)"
    )
    arrival = "struct(end_station_id AS station_id, ended_at AS moved_at, 1 AS change)"
    trips = distinct_trips(
        spark, tables, "start_station_id", "started_at", "end_station_id", "ended_at"
    )
    return trips.selectExpr(f"inline(array({departure}, {arrival}))").dropna()


def station_hourly_flow(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count departures and arrivals per station and hour; ``day_net`` is the cumulative net inflow since midnight."""
    daily_window = Window.partitionBy("station_id", date_of("hour_start")).orderBy(
        "hour_start"
    )
    return (
        _read_station_movements(spark, tables)
        .groupBy("station_id", hour_start("moved_at").alias("hour_start"))
        .agg(
            count_if(col("change") < 0).alias("departures"),
            count_if(col("change") > 0).alias("arrivals"),
        )
        .withColumn(
            "day_net", F.sum(col("arrivals") - col("departures")).over(daily_window)
        )
    )


STATION_HOURLY_FLOW_SQL = """
WITH once AS (SELECT DISTINCT * FROM trips),
movements AS (
    SELECT start_station_id AS station_id, date_trunc('hour', started_at) AS hour_start, -1 AS change FROM once
    UNION ALL SELECT end_station_id, date_trunc('hour', ended_at), 1 FROM once
)
SELECT station_id, hour_start, count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
       (sum(sum(change)) OVER (PARTITION BY station_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_net
FROM movements
WHERE station_id IS NOT NULL AND hour_start IS NOT NULL
GROUP BY station_id, hour_start
"""


def station_stock_needs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute overnight rebalancing targets: the bikes and free docks each station needs for each day.

    A station with ``bikes_needed`` bikes and ``places_needed`` free docks at midnight has enough of both all day.
    """
    movements = _read_station_movements(spark, tables).withColumn(
        "on_date", date_of("moved_at")
    )
    stock_range = running_total_range(
        movements, ["station_id", "on_date"], "moved_at", "change"
    )
    return stock_range.selectExpr(
        "station_id", "on_date", "-lowest AS bikes_needed", "highest AS places_needed"
    )


STATION_STOCK_NEEDS_SQL = """
WITH once AS (SELECT DISTINCT * FROM trips),
levels AS (
    SELECT station_id, time::DATE AS on_date, sum(change) OVER (PARTITION BY station_id, on_date ORDER BY time) AS stock
    FROM (SELECT start_station_id AS station_id, started_at AS time, -1 AS change FROM once
          UNION ALL SELECT end_station_id, ended_at, 1 FROM once)
    WHERE station_id IS NOT NULL AND time IS NOT NULL
)
SELECT station_id, on_date,
       greatest(-min(stock), 0)::BIGINT AS bikes_needed, greatest(max(stock), 0)::BIGINT AS places_needed
FROM levels
GROUP BY ALL
"""


def top_routes(spark: SparkSession, tables: Tables, routes: int = 20) -> DataFrame:
    """Return the busiest station-to-station routes per city and month, breaking ties by lowest station IDs."""
    month = month_start("started_at").alias("month_start")
    route_counts = (
        distinct_trips(
            spark,
            tables,
            month,
            "start_station_id",
            "end_station_id",
            where="started_at IS NOT NULL",
        )
        .groupBy("month_start", "start_station_id", "end_station_id")
        .agg(count("*").alias("trips"))
    )
    route_keys = ("start_station_id", "end_station_id")
    rank_window = Window.partitionBy("city", "month_start").orderBy(
        desc("trips"), *route_keys
    )
    return (
        filter_known_stations(route_counts, tables, "city")
        .withColumn("route_rank", row_number().over(rank_window))
        .where(col("route_rank") <= routes)
        .select(
            "city",
            "month_start",
            "route_rank",
            "start_station_id",
            "end_station_id",
            "trips",
        )
    )


TOP_ROUTES_SQL = """
WITH routes AS (
    SELECT s.city, date_trunc('month', started_at)::DATE AS month_start, start_station_id, end_station_id,
           count(DISTINCT trip_id) AS trips
    FROM trips JOIN stations s ON s.station_id = start_station_id JOIN stations e ON e.station_id = end_station_id
    WHERE started_at IS NOT NULL
    GROUP BY ALL
)
SELECT city, month_start, (row_number() OVER busiest)::INT AS route_rank, start_station_id, end_station_id, trips
FROM routes
WINDOW busiest AS (PARTITION BY city, month_start ORDER BY trips DESC, start_station_id, end_station_id)
QUALIFY route_rank <= 20
"""


def station_flow_rank(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each station's departure count and trip-weighted PageRank, which shows where bikes tend to accumulate."""
    route_keys = ("start_station_id", "end_station_id")
    flows = filter_known_stations(
        distinct_trips(spark, tables, *route_keys).groupBy(*route_keys).count(), tables
    )
    edges = flows.select(*route_keys, "count").toDF("source", "target", "weight")
    ranks = pagerank(read_station_lookup(spark, tables, "node"), edges)
    return ranks.selectExpr("node AS station_id", "out_weight AS departures", "score")


def approx_distinct_riders(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate distinct riders per start station and month; a null in either column marks that dimension's total.

    Sketches are built in a single scan and only they are shuffled. A theta sketch depends only on the set of riders,
    so duplicates and row order don't affect the estimates.
    """
    return (
        read_table(spark, tables, "trips")
        .where(
            "rider_id IS NOT NULL AND start_station_id IS NOT NULL AND started_at IS NOT NULL"
        )
        .groupBy("start_station_id", month_start("started_at").alias("month_start"))
        .agg(theta_sketch_agg("rider_id", SKETCH_SIZE_BITS).alias("sketch"))
        .cube("start_station_id", "month_start")
        .agg(
            theta_sketch_estimate(theta_union_agg("sketch", SKETCH_SIZE_BITS)).alias(
                "riders"
            )
        )
    )
