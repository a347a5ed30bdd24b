"""Tests for embedding deduplication and nearest-neighbour search."""

import math

import numpy as np
import pytest

from streakline.llm.embedding_dedup import find_similar_vectors
from streakline.llm.neighbours import CollisionIndex, find_nearest_neighbours
from streakline.llm.queries import near_duplicate_vectors, nearest_vectors
from streakline.llm.sql import NEAR_DUPLICATE_VECTORS_SQL
from streakline.llm.subspaces import Subspaces
from streakline.llm.tables import CORPUS_SCHEMAS
from tests.llm.support import (
    assert_matches_corpus_sql,
    find_connected_components,
    stored,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_rows

EMBEDDING_SCHEMA = CORPUS_SCHEMAS["embeddings"]
INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def clustered(seed: int, count: int, dim: int) -> np.ndarray:
    """Generate clustered vectors of varying magnitude, with many pairs near 0.98 cosine similarity."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dim))[rng.zipf(1.6, count) % 12]
    noise = rng.normal(size=(count, dim)) * rng.choice([0, 0.08, 0.14, 0.2], (count, 1))
    scales = rng.choice([1e-20, 1, 1, 3, 1e20], (count, 1))
    return ((centres + noise) * scales).astype(np.float32)


@pytest.mark.parametrize(("size", "cuts"), [(1, 3), (3, 7), (10, 4), (64, 9)])
def test_similar_vectors_are_colocated_in_a_primary_cell_of_some_block(size, cuts):
    vectors = clustered(size, 300, size).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    indices = np.arange(300)
    is_candidate = np.zeros((300, 300), bool)
    for block in Subspaces(4, 0.98).split(vectors):
        row, cell, is_primary = block.cells(cuts)
        assigned_cells, primary_cells = np.zeros((2, 300, 2**cuts))
        assigned_cells[row, cell], primary_cells[row, cell] = 1, is_primary
        colocated = primary_cells @ assigned_cells.T > 0
        is_near = block.within_budget(indices, indices)
        assert (primary_cells.sum(axis=1) == 1).all() and (colocated | colocated.T)[
            is_near
        ].all()
        is_candidate |= is_near
    assert is_candidate[unit_vectors @ unit_vectors.T >= 0.98].all()


def test_counts_each_similar_pair_once_in_skewed_cells(spark):
    vectors = clustered(1, 600, 24)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.98
    components = find_connected_components(
        [*range(600)], np.argwhere(adjacency).tolist()
    )
    df = add_conflicting_columns(
        table(spark, [*enumerate(vectors)], EMBEDDING_SCHEMA), "id group copies a kept"
    )
    assert_same_rows(
        find_similar_vectors(df, block_size=8, tile_vectors=64),
        [
            (id_, adjacency[id_].sum() - 1, components[id_], components[id_] == id_)
            for id_ in components
        ],
    )


def test_mixed_labels_dimensions_and_invalid_vectors_match_sql(spark, tmp_path):
    vectors = [
        *clustered(2, 150, 64),
        *clustered(3, 60, 2),
        *INVALID_VECTORS * 2,
        None,
        *INVALID_VECTORS * 2,
    ]
    rows = [
        (id_ - 20, vector, [0, 1, None][id_ % 3]) for id_, vector in enumerate(vectors)
    ]
    data_dir = write_corpus(tmp_path, embeddings=rows)
    result_df = near_duplicate_vectors(spark, data_dir)
    assert_matches_corpus_sql(result_df, NEAR_DUPLICATE_VECTORS_SQL, data_dir)


def test_deduplicates_ids_and_drops_null_ids(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, None),
        (2, [2.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = table(spark, rows, EMBEDDING_SCHEMA)
    assert collect_sorted_rows(find_similar_vectors(df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    assert collect_sorted_rows(find_nearest_neighbours(df, df)) == [
        (1, 1, 2, 1.0),
        (2, 1, 1, 1.0),
    ]


def test_empty_input_returns_empty_results(spark):
    df = table(spark, [], EMBEDDING_SCHEMA)
    assert find_similar_vectors(df).isEmpty()
    assert find_nearest_neighbours(df, df).isEmpty()


@pytest.mark.parametrize("size", [1, 2, 8, 64, 300])
@pytest.mark.parametrize("shape", ["even", "clustered", "far from the origin"])
def test_collision_index_meets_recall_target(size, shape):
    gaussian = np.random.default_rng(size).normal(size=(3000, size))
    clustered_vectors = clustered(size, 3000, size) + 1e-3 * gaussian
    vectors = {
        "even": gaussian,
        "clustered": clustered_vectors,
        "far from the origin": gaussian + 1e6,
    }[shape]
    index = CollisionIndex(np.arange(3000), vectors, lines=128, miss_rate=0.02)
    hits = []
    for id_ in range(20):
        kth_distance = np.sort(np.sqrt(np.square(vectors - vectors[id_]).sum(axis=1)))[
            10
        ]
        hits.append(index.search(id_, vectors[id_], 10)[1] <= kth_distance)
    assert np.mean(hits) >= 0.95


def test_breaks_ties_by_lowest_id_across_shards_and_blocks(spark):
    duplicate_rows = [(id_, [3.0, 4.0]) for id_ in range(100)]
    distinct_rows = [
        (-1, [3.0, 5.0]),
        (200, [1.0, 2.0, 2.0]),
        (201, [1.0, 2.0, 4.0]),
        (202, [7.0]),
    ]
    df = table(
        spark,
        [*duplicate_rows, *distinct_rows, *enumerate(INVALID_VECTORS, 300)],
        EMBEDDING_SCHEMA,
    )
    vectors = add_conflicting_columns(df, "id rank score shard")
    queries = vectors.where("vec_id IN (-1, 1, 200, 202) OR vec_id >= 300")
    assert collect_sorted_rows(
        find_nearest_neighbours(vectors, queries, k=2, shard_vectors=7, block_queries=2)
    ) == [
        (-1, 1, 0, 1.0),
        (-1, 2, 1, 1.0),
        (1, 1, 0, 0.0),
        (1, 2, 2, 0.0),
        (200, 1, 201, 2.0),
    ]


def test_recall_against_brute_force_search_on_sample_data(spark, large_dir):
    ids, vectors = map(
        np.array, zip(*stored(large_dir, "embeddings", "vec_id", "embedding"))
    )
    results = (
        nearest_vectors(spark, large_dir).toArrow().to_pandas().sort_values("rank")
    )
    hits = []
    for query_id, query in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0]):
        distances = dict(zip(ids, np.linalg.norm(vectors - query, axis=1)))
        neighbours = results[results.query_id == query_id]
        assert (
            neighbours["rank"].tolist() == [*range(1, 11)]
            and neighbours.score.is_monotonic_increasing
        )
        assert neighbours.score.tolist() == pytest.approx(
            [*map(distances.get, neighbours.vec_id)], rel=1e-14
        )
        hits += neighbours.vec_id.isin(
            sorted(distances, key=distances.get)[1:11]
        ).tolist()
    assert np.mean(hits) >= 0.95
