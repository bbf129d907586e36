"""An exact geospatial nearest-neighbour join that uses a grid index to compare only nearby candidates."""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from pannier.functions.geo import cartesian_sql, great_circle_m
from pannier.operators.lookup import lookup
from pannier.workspace import materialize

_AXES = ("x", "y", "z")

# Points are bucketed into *cells*, small cubes in a 3D Cartesian grid.
_CELL_SIDE_M = 128
_CELL_DIAGONAL_M = math.ceil(math.sqrt(3) * _CELL_SIDE_M)

# Cube side lengths at which places are indexed. The largest is over twice the Earth's diameter, so no place is missed.
_SEARCH_SIDES_M = [2**power for power in range(9, 26)]


def find_nearest_place(
    points_df: DataFrame, places_df: DataFrame, point_id_col: str, place_id_col: str
) -> DataFrame:
    """Find each point's nearest place at any distance. Both inputs need their id column and valid ``lat`` and ``lon``.

    Returns the two ids and ``distance_m``, one row per point id. Ties go to the lowest place id, and if there are no
    places the last two columns are null. The search runs once per occupied cell, so its cost scales with the area
    covered rather than the number of points. Each point is then compared only with its cell's few candidate places.
    """
    by_position = places_df.groupBy(
        col("lat").alias("site_lat"), col("lon").alias("site_lon")
    )
    sites_df = by_position.agg(F.min(place_id_col).alias(place_id_col))
    point_cells_df = points_df.withColumn("position", expr(cartesian_sql("lat", "lon")))
    point_cells_df = point_cells_df.withColumn(
        "cell", _cube_id("position", _CELL_SIDE_M)
    )
    candidates_df = materialize(
        _find_candidate_sites(point_cells_df, sites_df).select(
            "cell", *sites_df.columns
        )
    )

    distance = great_circle_m(col("lat"), col("lon"), col("site_lat"), col("site_lon"))
    match = when(
        col(place_id_col).isNotNull(),
        struct(distance.alias("distance_m"), place_id_col),
    )
    return (
        lookup(
            point_cells_df.drop("position").dropDuplicates([point_id_col]),
            candidates_df,
            "cell",
            census=point_cells_df,
        )
        .groupBy(point_id_col)
        .agg(F.min(match).alias("nearest"))
        .select(point_id_col, f"nearest.{place_id_col}", "nearest.distance_m")
    )


def _find_candidate_sites(point_cells_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Pair each occupied cell with the sites at most one cell diagonal farther from its centre than the nearest."""
    centre_coords = (
        expr(
            f"(floor(position.{axis} / {_CELL_SIDE_M}) + 0.5D) * {_CELL_SIDE_M} AS {axis}"
        )
        for axis in _AXES
    )
    cells_df = point_cells_df.select(
        "cell", struct(*centre_coords).alias("centre")
    ).distinct()
    exploded_sides = explode(lit(_SEARCH_SIDES_M))

    # Index each site in all eight cubes within half a side of it, so one lookup finds all sites within that distance.
    cube_ids = (
        _cube_id("site", "side", offsets)
        for offsets in itertools.product((-0.5, 0.5), repeat=3)
    )
    site_index_df = materialize(
        sites_df.withColumn("site", expr(cartesian_sql("site_lat", "site_lon")))
        .withColumn("side", exploded_sides)
        .withColumn("cube", explode(array(*cube_ids)))
        .select(xxhash64("side", "cube").alias("listing"), "site", *sites_df.columns)
    )

    # Any site gives an upper bound on the nearest distance, and so a side length at which one cube has all candidates.
    samples_df = materialize(
        site_index_df.groupBy("listing").agg(F.min("site").alias("site"))
    )
    queries_df = (
        _join_on_cube(cells_df.withColumn("side", exploded_sides), samples_df)
        .groupBy("cell", "centre")
        .agg(
            expr(
                f"shiftleft(2, int(ceil(log2(min(gap_m) + {_CELL_DIAGONAL_M})))) AS side"
            )
        )
    )
    return (
        _join_on_cube(queries_df, site_index_df)
        .withColumn("least_gap_m", F.min("gap_m").over(Window.partitionBy("cell")))
        .where(f"gap_m <= least_gap_m + {_CELL_DIAGONAL_M}")
    )


def _join_on_cube(queries_df: DataFrame, site_index_df: DataFrame) -> DataFrame:
    """Join each cell to the sites indexed in its cube, and add ``gap_m``, their Euclidean distance from its centre."""
    # The largest cubes contain every cell, so the join is skewed: broadcast the index if it fits, else salt those keys.
    queries_df = queries_df.withColumn(
        "listing", xxhash64("side", _cube_id("centre", "side"))
    )
    pairs_df = lookup(queries_df, site_index_df, "listing", "inner")
    squared_distance_sql = " + ".join(
        f"pow(centre.{axis} - site.{axis}, 2)" for axis in _AXES
    )
    return pairs_df.withColumn("gap_m", sqrt(expr(squared_distance_sql)))


def _cube_id(
    position_col: str, side: int | str, offsets: tuple[float, ...] = (0, 0, 0)
) -> Column:
    """Return the id of the cube containing ``position_col`` after shifting it by ``offsets`` side lengths per axis."""
    x, y, z = (
        f"floor({position_col}.{axis} / {side} + {offset}D)"
        for axis, offset in zip(_AXES, offsets, strict=True)
    )
    return expr(f"shiftleft({x}, 40) + shiftleft({y}, 20) + {z}")
