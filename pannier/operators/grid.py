"""Connected-component labelling for grid regions of any size and shape."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    posexplode,
    shiftright,
    struct,
)

from pannier.operators.graph import connected_components
from pannier.operators.lookup import lookup
from pannier.workspace import materialize

# Grid cells are labelled in tiles of 2**8 by 2**8. Cell ids preserve (y, x) order as long as abs(x) < 2**30.
_TILE_BITS = 8
_IDS_PER_ROW = 2**32


def cluster_adjacent_cells(cells_df: DataFrame) -> DataFrame:
    """Cluster grid cells (``y``, ``x``) that are connected through shared sides or corners (8-connectivity).

    Adds ``cluster``, an id shared by connected cells. Each task labels tiles of bounded size, which overlap by one
    cell. Only the local components that meet in an overlap go through the distributed connected-components step.
    """
    tile_keys = [
        struct(
            shiftright(col("y") + dy, _TILE_BITS), shiftright(col("x") + dx, _TILE_BITS)
        )
        for dy, dx in itertools.product((0, 1), repeat=2)
    ]
    tiled_df = cells_df.select(
        "*",
        (col("y").cast("long") * _IDS_PER_ROW + col("x")).alias("_id"),
        posexplode(array_distinct(array(*tile_keys))).alias("_copy", "_tile"),
        (tile_keys[0] != tile_keys[-1]).alias("_is_shared"),
    )
    schema = tiled_df.withColumn("node", col("_id")).schema
    labelled_df = materialize(
        tiled_df.groupBy("_tile").applyInArrow(_make_tile_labeller(), schema)
    )

    overlap_edges_df = (
        labelled_df.where("_is_shared")
        .select(F.min("node").over(Window.partitionBy("_id")), "node")
        .toDF("a", "b")
    )
    joined_df = lookup(
        labelled_df.where("_copy = 0"),
        materialize(connected_components(overlap_edges_df)),
        "node",
    )
    return joined_df.select(
        *cells_df.columns, coalesce("component", "node").alias("cluster")
    )


def _make_tile_labeller():
    forward_offsets = np.array([1, _IDS_PER_ROW - 1, _IDS_PER_ROW, _IDS_PER_ROW + 1])

    def label_tile(tile: pa.Table) -> pa.Table:
        """Add ``node``: the minimum id in each cell's connected component within the tile."""
        tile = tile.sort_by("_id")
        ids = tile["_id"].to_numpy()
        neighbour_ids = ids[:, None] + forward_offsets
        src, direction = np.nonzero(np.isin(neighbour_ids, ids))
        dst = np.searchsorted(ids, neighbour_ids[src, direction])
        root = np.arange(len(ids))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        return tile.append_column("node", pa.array(ids[root]))

    return label_tile
