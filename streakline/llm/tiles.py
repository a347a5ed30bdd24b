"""Partition the pairwise comparisons within a bucket into tiles of bounded size.

Members marked ``is_host`` (*hosts*) are compared with every member of their bucket; non-hosts are
not compared with each other. A small bucket is one tile. An oversized bucket becomes a grid, with
hosts hash-partitioned across its rows and all members across its columns, so no task holds more
than one row partition and one column partition. Each candidate pair is compared in exactly one
tile, and tiles return summaries, never the pairs themselves.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakline.storage.scratch import Materializer


def assign_to_tiles(
    members: DataFrame,
    bucket_cols: Sequence[str],
    load: Column,
    checkpoint: Materializer,
) -> DataFrame:
    """Return one row per member and assigned ``tile``, flagged ``in_row``, ``in_column`` or both.

    ``members`` must have the ``bucket_cols``, ``id`` and ``is_host``. ``load`` is the fraction of a
    tile side's capacity that a member uses.
    """
    load = F.least(load, F.lit(1.0))
    grid_sizes = members.groupBy(*bucket_cols).agg(
        F.ceil(F.sum(F.when(F.col("is_host"), load))).alias("rows"),
        F.ceil(F.sum(load)).alias("columns"),
    )
    oversized_buckets = checkpoint(grid_sizes.where(F.col("columns") > 1))
    members_with_grid = members.join(
        oversized_buckets, list(bucket_cols), "left"
    ).fillna(1, ["rows", "columns"])

    n_rows = F.col("rows")
    n_columns = F.col("columns")
    tile = F.col("tile")
    row = F.pmod(F.xxhash64("id"), n_rows)
    column = F.pmod(F.xxhash64("id"), n_columns)
    column_tiles = F.transform(
        F.sequence(F.lit(0), n_rows - 1), lambda row_idx: row_idx * n_columns + column
    )
    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    tiles = F.when(F.col("is_host"), F.array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    return members_with_grid.withColumn("tile", F.explode(tiles)).select(
        *members.columns,
        "tile",
        (F.col("is_host") & (tile - tile % n_columns == row * n_columns)).alias(
            "in_row"
        ),
        (tile % n_columns == column).alias("in_column"),
    )


def sort_tile_members(tile: pa.Table) -> pa.RecordBatch:
    """Sort a tile's members deterministically: hosts first, then by id."""
    sorted_tile = tile.sort_by([("is_host", "descending"), ("id", "ascending")])
    return pa.concat_batches(sorted_tile.to_batches())


def get_candidate_pairs(
    tile: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of a tile's two sides and a mask that selects each candidate pair once."""
    left = np.flatnonzero(tile["in_row"])
    right = np.flatnonzero(tile["in_column"])
    ids = np.asarray(tile["id"])
    is_host = np.asarray(tile["is_host"])
    return left, right, ~is_host[right] | (ids[left, None] < ids[right])
