"""Reports on bike parking locations, with a focus on off-station parking."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct

from pannier.functions.geo import is_valid_position
from pannier.functions.sql import GEOHASH7, temporary_functions
from pannier.operators.grid import cluster_adjacent_cells
from pannier.operators.nearest import find_nearest_place
from pannier.operators.script import run_sql_script
from pannier.scripts import script_path
from pannier.sources.tables import Tables, distinct_trips, read_table
from pannier.workspace import unique_name

CELLS_PER_DEGREE = 1000


def _is_parked_off_station() -> Column:
    return col("end_station_id").isNull() & is_valid_position(
        col("end_lat"), col("end_lon")
    )


def parking_by_geohash(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count all trips, trips that ended off-station and distinct bikes per geohash cell of the end position."""
    geohash = GEOHASH7._replace(name=unique_name("geohash"))
    trips = read_table(spark, tables, "trips")
    with temporary_functions(spark, geohash):
        return run_sql_script(
            spark,
            script_path("parking_cells"),
            {"geohash": geohash.name},
            views={"trips": trips},
        )


PARKING_BY_GEOHASH_SQL = """
WITH RECURSIVE halved (trip_id, bits, code, here, low, high, other, other_low, other_high) AS (
    SELECT DISTINCT trip_id, 0, 0::BIGINT, end_lon, -180::DOUBLE, 180::DOUBLE, end_lat, -90::DOUBLE, 90::DOUBLE
    FROM trips
    WHERE abs(end_lat) <= 90 AND abs(end_lon) <= 180
    UNION ALL
    SELECT trip_id, bits + 1, 2 * code + (here >= middle)::INT, other, other_low, other_high,
           here, if(here >= middle, middle, low), if(here >= middle, high, middle)
    FROM (SELECT *, (low + high) / 2 AS middle FROM halved WHERE bits < 35)
)
SELECT array_to_string(['0123456789bcdefghjkmnpqrstuvwxyz'[1 + (code >> shift & 31)]
                        FOR shift IN [30, 25, 20, 15, 10, 5, 0]], '') AS cell,
       count(*) AS trips, count(*) FILTER (end_station_id IS NULL) AS stray_trips, count(DISTINCT bike_id) AS bikes
FROM (SELECT DISTINCT * FROM trips) JOIN halved USING (trip_id)
WHERE bits = 35
GROUP BY code
"""


def nearest_station(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the nearest station and its great-circle distance for each trip that ended off-station."""
    trips = read_table(spark, tables, "trips")
    off_station_trips = trips.where(_is_parked_off_station()).selectExpr(
        "trip_id", "end_lat AS lat", "end_lon AS lon"
    )
    stations = read_table(spark, tables, "stations").where(
        is_valid_position(col("lat"), col("lon"))
    )
    return find_nearest_place(off_station_trips, stations, "trip_id", "station_id")


NEAREST_STATION_SQL = """
SELECT trip_id, nearest.station_id, nearest.distance_m
FROM (SELECT DISTINCT * FROM trips WHERE end_station_id IS NULL AND abs(end_lat) <= 90 AND abs(end_lon) <= 180)
LEFT JOIN LATERAL (
    SELECT station_id, 2 * 6371000 * asin(sqrt(least(1, sin(radians(lat - end_lat) / 2) ^ 2
               + cos(radians(end_lat)) * cos(radians(lat)) * sin(radians(lon - end_lon) / 2) ^ 2))) AS distance_m
    FROM stations
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    ORDER BY distance_m, station_id
    LIMIT 1
) nearest ON true
"""


def stray_parking_hotspots(
    spark: SparkSession, tables: Tables, min_trips: int = 2
) -> DataFrame:
    """Find clusters of frequent off-station parking as candidate sites for new stations.

    A 0.001-degree grid cell is dense if at least ``min_trips`` trips ended off-station in it. Returns one row per
    cluster of adjacent dense cells, with its minimum cell by (y, x), cell count and trip count.
    """
    y, x = (
        floor(col(coord_col) * CELLS_PER_DEGREE).cast("int")
        for coord_col in ("end_lat", "end_lon")
    )
    dense_cells = (
        distinct_trips(
            spark, tables, y.alias("y"), x.alias("x"), where=_is_parked_off_station()
        )
        .groupBy("y", "x")
        .agg(count("*").alias("trips"))
        .where(col("trips") >= min_trips)
    )
    return (
        cluster_adjacent_cells(dense_cells)
        .groupBy("cluster")
        .agg(
            F.min(struct("y", "x")).alias("lowest"),
            count("*").alias("cells"),
            F.sum("trips").alias("trips"),
        )
        .selectExpr("lowest.y AS cell_y", "lowest.x AS cell_x", "cells", "trips")
    )
