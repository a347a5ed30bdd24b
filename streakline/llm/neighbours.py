"""Approximate nearest neighbour search using query-aware LSH with collision counting.

The index stores one sorted array of projected values per random projection (Huang et al.,
"Query-aware locality-sensitive hashing", 2015). A vector *collides* with a query on a projection if
their projected values are within the search radius. Increasing the radius only widens the search
windows, so no rehashing is needed. Candidates with enough collisions are ranked by exact distance.

Vectors are hash-partitioned into shards by id, so duplicate embeddings do not cause skew. Queries
are split into blocks and replicated to every shard. Each task handles one shard and one block.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from streakline.llm.vectors import (
    as_matrix,
    is_valid_embedding,
    deduplicate_by_id,
    random_unit_vectors,
)
from streakline.storage.scratch import materialize, scratch_scope

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_CALIBRATION_DIRECTIONS = 2000
_LEAST_GROWTH, _GREATEST_GROWTH = 1.1, 8.0


class CollisionIndex:
    """An LSH index of sorted random projections, where ``lines`` is the number of projections.

    The collision threshold is calibrated so that a vector at exactly the search radius, in a random
    direction, is missed with probability ``miss_rate``. Closer vectors are missed less often.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, lines: int, miss_rate: float
    ):
        self._ids, self._vectors = ids, vectors
        dim = vectors.shape[1]
        self._axes = random_unit_vectors(dim, lines) * np.sqrt(dim)
        projections = self._axes.T @ vectors.T
        self._rows = (
            np.argsort(projections, axis=1).astype(np.min_scalar_type(len(ids))).ravel()
        )
        # Complex numbers sort by real part first, so one searchsorted call covers all projections.
        self._lines = np.arange(lines)
        self._sorted = (
            self._lines[:, None] + 1j * np.sort(projections, axis=1)
        ).ravel()

        offsets = np.random.default_rng(1).normal(size=(_CALIBRATION_DIRECTIONS, dim))
        collides = np.abs(offsets @ self._axes) <= np.linalg.norm(
            offsets, axis=1, keepdims=True
        )
        self._threshold = np.quantile(collides.sum(axis=1), miss_rate, method="lower")

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the ``k`` nearest vectors found, excluding ``query_id``.

        The search radius expands until it covers the ``k``-th smallest distance found.
        """
        is_self = self._ids == query_id
        k = min(k, len(self._ids) - is_self.sum())
        collisions = np.where(is_self, -len(self._lines) - 1, 0)
        distances = np.full(len(self._ids), np.inf)
        centres = self._lines + 1j * (query @ self._axes)
        low = high = np.searchsorted(self._sorted, centres)
        radius = self._first_radius(centres, low + k)
        while k:
            new_low = np.searchsorted(self._sorted, centres - 1j * radius, side="left")
            new_high = np.searchsorted(
                self._sorted, centres + 1j * radius, side="right"
            )
            collisions += self._entries(new_low, low) + self._entries(high, new_high)
            low, high = new_low, new_high

            candidates = np.flatnonzero(
                (collisions >= self._threshold) & np.isinf(distances)
            )
            distances[candidates] = np.sqrt(
                np.square(self._vectors[candidates] - query).sum(axis=1)
            )
            kth_distance = np.partition(distances, k - 1)[k - 1]
            if kth_distance <= radius:
                break
            threshold_ratio = self._threshold / max(np.partition(collisions, -k)[-k], 1)
            growth_factor = np.clip(threshold_ratio, _LEAST_GROWTH, _GREATEST_GROWTH)
            radius = min(kth_distance, radius * growth_factor)
        verified = np.flatnonzero(np.isfinite(distances))
        nearest = verified[np.lexsort((self._ids[verified], distances[verified]))[:k]]
        return self._ids[nearest], distances[nearest]

    def _entries(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count each vector's occurrences in the given ranges of the sorted projections."""
        slices = [
            self._rows[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.bincount(np.concatenate(slices), minlength=len(self._ids))

    def _first_radius(self, centres: np.ndarray, indices: np.ndarray) -> float:
        """Return a positive initial radius from the median gap to the entries at ``indices``."""
        gaps = np.abs(self._sorted.take(indices, mode="clip").imag - centres.imag)
        return max(
            np.median(gaps), 1e-12 * np.abs(centres.imag).max(), np.finfo(float).tiny
        )


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    lines: int = 128,
    miss_rate: float = 0.02,
    shard_vectors: int = 16_384,
    block_queries: int = 4096,
) -> DataFrame:
    """Find each query's ``k`` nearest vectors by Euclidean distance, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding`` columns. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact distance as ``score``; ties go to the smaller id. A query only matches
    vectors of the same dimension, excluding its own id. Rows with a null id are dropped, as are
    null or zero vectors and those with a null or non-finite element. Rows are deduplicated by id,
    keeping the greatest embedding.
    """

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return _NEIGHBOUR_SCHEMA.empty_table()
        shard_arrays = np.asarray(shard["id"]), as_matrix(shard["embedding"])
        index = CollisionIndex(*shard_arrays, lines, miss_rate)
        query_ids = np.asarray(block["id"])
        queries = zip(query_ids, as_matrix(block["embedding"]), strict=True)
        ids, distances = zip(
            *(index.search(id_, query, k) for id_, query in queries), strict=True
        )
        repeated_query_ids = np.repeat(query_ids, [*map(len, ids)])
        return pa.table(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(distances)],
            _NEIGHBOUR_SCHEMA,
        )

    spark = vectors_df.sparkSession
    with scratch_scope(spark) as materialize_temp:
        valid_vectors_df = materialize_temp(
            deduplicate_by_id(vectors_df).where(is_valid_embedding())
        )
        valid_queries_df = materialize_temp(
            deduplicate_by_id(queries_df).where(is_valid_embedding())
        )
        parallelism = spark.sparkContext.defaultParallelism
        n_shards = max(math.ceil(valid_vectors_df.count() / shard_vectors), parallelism)
        n_blocks = max(math.ceil(valid_queries_df.count() / block_queries), 1)
        grouped_vectors = _group_by_shard_and_block(
            valid_vectors_df,
            _hash_partition_id(n_shards),
            _explode_partition_ids(n_blocks),
            n_shards,
            n_blocks,
        )
        grouped_queries = _group_by_shard_and_block(
            valid_queries_df,
            _explode_partition_ids(n_shards),
            _hash_partition_id(n_blocks),
            n_shards,
            n_blocks,
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return materialize(
            grouped_vectors.cogroup(grouped_queries)
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= k)
        )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _group_by_shard_and_block(
    df: DataFrame, shard_id: Column, block_id: Column, n_shards: int, n_blocks: int
) -> GroupedData:
    """Use one partition per (shard, block) pair, since input size understates the search cost."""
    keyed_df = df.select("*", shard_id.alias("shard"), block_id.alias("block")).select(
        *df.columns,
        (F.col("block") * n_shards + F.col("shard")).alias("task"),
        F.size("embedding").alias("dimensions"),
    )
    return keyed_df.repartitionById(n_shards * n_blocks, "task").groupBy(
        "task", "dimensions"
    )
