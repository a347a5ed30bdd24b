"""Find near-duplicate embeddings using a subspace pigeonhole join with no false negatives.

Each block of coordinates is range-joined on a grid (see ``subspaces``). A candidate pair is
assigned to the first block that finds it, which deduplicates candidates across blocks without a
shuffle, and is verified there against the original vectors. Tasks return only link counts and a
spanning forest, so the row count stays linear even for cliques of thousands of vectors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.llm.subspaces import Subspaces
from streakline.llm.tiles import assign_to_tiles, sort_tile_members, get_candidate_pairs
from streakline.llm.vectors import as_matrix, is_valid_embedding, deduplicate_by_id
from streakline.operators.graphs import connected_components, replace_with_component
from streakline.operators.kernels import find_roots
from streakline.storage.scratch import Materializer, materialize, scratch_scope

_CELL_KEYS = ("group", "dimensions", "block", "cell")
_MIN_SPLITS = 2
_VECTORS_PER_SLICE = 2048


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    block_size: int = 16,
    tile_vectors: int = 2048,
) -> DataFrame:
    """Link and cluster vectors whose ``embedding`` cosine similarity is at least ``threshold``.

    Only vectors of the same dimension are compared. If ``within`` names a column, they must also
    share a non-null value in it. Null vectors, zero vectors and vectors with a null or non-finite
    element are never linked.

    Returns, per distinct non-null ``vec_id``: ``n_links``, the number of other vectors directly
    linked to it; ``component_id``, the minimum id in its connected component; and ``kept``, whether
    it has that minimum id. Duplicate ids are resolved by keeping the greatest embedding.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, unlike {threshold}")
    subspaces = Subspaces(block_size, threshold)
    with scratch_scope(vectors.sparkSession) as materializer:
        deduped_df = materializer(
            deduplicate_by_id(
                vectors, (F.col(within) if within else F.lit(0)).alias("group")
            )
        )
        distinct_vectors = materializer(
            deduped_df.where(is_valid_embedding() & F.isnotnull("group"))
            .groupBy("group", F.size("embedding").alias("dimensions"), "embedding")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        cell_assignments = _assign_to_cells(
            _with_split_counts(distinct_vectors, tile_vectors, materializer), subspaces
        )
        tiles = assign_to_tiles(
            cell_assignments, _CELL_KEYS, F.lit(1 / tile_vectors), materializer
        ).groupBy(*_CELL_KEYS, "tile")
        links = materializer(
            tiles.applyInArrow(
                lambda tile: _link_similar_vectors(tile, subspaces),
                "a long, b long, n long",
            )
        )
        return materialize(
            _propagate_links_to_duplicates(
                deduped_df, distinct_vectors, links, materializer
            )
        )


def _with_split_counts(
    vectors: DataFrame, vectors_per_cell: int, materializer: Materializer
) -> DataFrame:
    """Add ``cuts``, the per-group split count that yields cells of about ``vectors_per_cell``."""
    n_splits = F.greatest(
        F.ceil(F.log2(F.count("*") / vectors_per_cell)), F.lit(_MIN_SPLITS)
    )
    grids = materializer(
        vectors.groupBy("group", "dimensions").agg(n_splits.alias("cuts"))
    )
    return vectors.join(grids, ["group", "dimensions"])


def _assign_to_cells(vectors: DataFrame, subspaces: Subspaces) -> DataFrame:
    """Emit a row per vector, ``block`` and assigned ``cell``; ``is_host`` marks its primary cell."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, n_splits in _split_batches_by_grid(batches):
            embeddings = as_matrix(batch["embedding"])
            for block_index, block in enumerate(subspaces.split(embeddings)):
                row_indices, cell_ids, is_host = block.cells(n_splits)
                cell_columns = {
                    "block": np.full(len(row_indices), block_index),
                    "cell": cell_ids,
                    "is_host": is_host,
                }
                columns = dict(
                    zip(
                        batch.schema.names, batch.take(row_indices).columns, strict=True
                    )
                )
                yield pa.record_batch(columns | cell_columns)

    schema = f"{vectors.schema.toDDL()}, block long, cell long, is_host boolean"
    return vectors.mapInArrow(assign_cells, schema)


def _split_batches_by_grid(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, int]]:
    for batch in batches:
        grids = np.column_stack([batch["dimensions"], batch["cuts"]])
        for dimensions, n_splits in np.unique(grids, axis=0):
            grid_batch = batch.filter((grids == (dimensions, n_splits)).all(axis=1))
            for start in range(0, len(grid_batch), _VECTORS_PER_SLICE):
                yield grid_batch.slice(start, _VECTORS_PER_SLICE), n_splits


def _link_similar_vectors(members: pa.Table, subspaces: Subspaces) -> pa.Table:
    """Return each linked vector ``a`` with its root ``b`` and link count ``n`` within the tile."""
    tile = sort_tile_members(members)
    vectors = as_matrix(tile["embedding"])
    tile_block = tile["block"][0].as_py()
    blocks = subspaces.split(vectors)
    left, right, pair_mask = get_candidate_pairs(tile)
    for block_index in (tile_block, *range(tile_block)):
        pair_mask &= blocks[block_index].within_budget(left, right) == (
            block_index == tile_block
        )
        rows = pair_mask.any(axis=1)
        columns = pair_mask.any(axis=0)
        left = left[rows]
        right = right[columns]
        pair_mask = pair_mask[rows][:, columns]

    norms = np.linalg.norm(vectors, axis=1)
    similarities = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    )
    rows, columns = np.nonzero(pair_mask & (similarities >= subspaces.threshold))
    src, dst = left[rows], right[columns]
    ids = np.asarray(tile["id"])
    copy_counts = np.asarray(tile["copies"])
    link_counts = np.bincount(src, copy_counts[dst], len(ids)) + np.bincount(
        dst, copy_counts[src], len(ids)
    )
    summary = {
        "a": ids,
        "b": ids[find_roots(src, dst, len(ids))],
        "n": link_counts.astype(np.int64),
    }
    return pa.table(summary).filter(link_counts > 0)


def _propagate_links_to_duplicates(
    vectors: DataFrame,
    distinct_vectors: DataFrame,
    links: DataFrame,
    materializer: Materializer,
) -> DataFrame:
    """Propagate each representative's links to its exact duplicates and link those to each other."""
    representatives = materializer(
        distinct_vectors.where(F.col("copies") > 1).withColumnRenamed("id", "a")
    )
    members = vectors.join(representatives, ["group", "embedding"], "left").select(
        "id", "copies", F.coalesce("a", "id").alias("a")
    )
    link_counts = members.join(
        materializer(links.groupBy("a").agg(F.sum("n").alias("n"))), "a", "left"
    )
    return replace_with_component(
        link_counts.fillna({"n": 0, "copies": 1}), "a", connected_components(links)
    ).select(
        F.col("id").alias("vec_id"),
        (F.col("n") + F.col("copies") - 1).alias("n_links"),
        F.col("a").alias("component_id"),
        (F.col("id") == F.col("a")).alias("kept"),
    )
