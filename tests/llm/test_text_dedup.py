"""Tests for near-duplicate document detection and removal."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streakline.llm import sketches
from streakline.llm.arrays import RaggedArray
from streakline.llm.queries import near_duplicate_documents
from streakline.llm.sketches import MinHashLSH, count_shared_shingles
from streakline.llm.sql import NEAR_DUPLICATE_DOCUMENTS_SQL
from streakline.llm.structure import count_words
from streakline.llm.text_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from streakline.llm.tiles import assign_to_tiles, sort_tile_members, get_candidate_pairs
from streakline.llm.words import build_shingle_sets
from streakline.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    find_connected_components,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def compute_expected_groups(texts: list[str | None], width: int) -> list[tuple]:
    """Compute the expected groups by brute-force Jaccard similarity, using list indices as IDs."""
    shingle_sets = [build_shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and Fraction(len(a & b), len(a) + len(b) - len(a & b)) >= Fraction(4, 5)
    ]
    components = find_connected_components([*range(len(texts))], edges)
    return [
        (id_, len(shingle_sets[id_]), components[id_], components[id_] == id_)
        for id_ in components
    ]


def make_numbered_text(prefix: str, start: int, stop: int) -> str:
    """Build a text of numbered words, so that two texts share words only where their ranges overlap."""
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.none() | st.text("aAbÄä \n\v\x1f\xa0"), min_size=1), st.integers(1, 5)
)
def test_word_shingle_and_overlap_counts_match_python_reference(texts, width):
    column = pa.array(texts, pa.string())
    expected = [build_shingles(text, width) for text in texts]
    assert count_words(RaggedArray.of_bytes(column)).tolist() == [
        len(split_words(text)) for text in texts
    ]
    shingle_sets = build_shingle_sets(column, width)
    indices = np.arange(len(texts))
    assert shingle_sets.lengths.tolist() == [*map(len, expected)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sketches, "_MATRIX_CELLS", 10)
        shared_counts = count_shared_shingles(shingle_sets, indices, indices)
    for i, j in combinations(indices, 2):
        assert shared_counts[i, j] == len(expected[i] & expected[j])


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_minhash_estimates_jaccard_similarity_even_with_mostly_empty_bins(size):
    rng = np.random.default_rng(size)
    lsh = MinHashLSH(50, 8)
    matches = []
    for _ in range(200):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        signature_a, signature_b = (
            lsh.signature(np.sort(hashes)) for hashes in (union, union[size // 5 :])
        )
        matches.append((signature_a == signature_b).reshape(50, 8))
    assert np.mean(matches) == pytest.approx(0.8, abs=0.01)
    assert np.all(matches, axis=2).mean() == pytest.approx(0.8**8, abs=0.02)


def test_each_candidate_pair_appears_in_exactly_one_bounded_tile(spark):
    rows = [(id_ // 60, id_, id_ % 2 == 0) for id_ in range(65)]
    members_df = table(spark, rows, "bucket int, id bigint, is_host boolean")
    assignments = (
        assign_to_tiles(members_df, ["bucket"], F.lit(0.1), materialize)
        .toArrow()
        .to_pandas()
    )
    actual_pairs = []
    for _, group in assignments.groupby(["bucket", "tile"]):
        tile = sort_tile_members(pa.Table.from_pandas(group))
        (left, right, pair_mask), ids = (
            get_candidate_pairs(tile),
            tile["id"].to_pylist(),
        )
        actual_pairs += [
            tuple(sorted((ids[left[i]], ids[right[j]])))
            for i, j in np.argwhere(pair_mask)
        ]
        assert len(tile) < 30
    expected_pairs = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and (a[2] or b[2])
    ]
    assert sorted(actual_pairs) == expected_pairs


def test_transitive_chains_large_clusters_and_threshold_cases_match_brute_force(spark):
    rng = random.Random(8)
    chain = [make_numbered_text("c", start, start + 91) for start in range(0, 300, 10)]
    at_threshold = [
        make_numbered_text(f"t{n}-", 0, n * k + 1)
        for n in (1, 2, 20, 400)
        for k in (4, 5)
    ]
    below_threshold = [make_numbered_text("b", 0, 400), make_numbered_text("b", 0, 501)]
    suffixes = [
        make_numbered_text(f"own{n}-", 0, rng.randint(6, 25)) for n in range(150)
    ]
    templated = [f"{make_numbered_text('p', 0, 80)} {suffix}" for suffix in suffixes]
    edited = [
        make_numbered_text("e", 0, 60).replace(f"e{rng.randrange(60)} ", f"x{n} ")
        for n in range(60)
    ]
    long_text = prose(rng, 400_000)
    texts = [
        *chain,
        *at_threshold,
        *below_threshold,
        *templated,
        *edited,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [
        "ONE",
        "Two words",
        long_text,
        long_text[: len(long_text) // 2],
        f"{long_text} more",
    ]
    rng.shuffle(texts)
    docs_df = add_conflicting_columns(
        table(spark, [*enumerate(texts)]), "id digest bucket component_id kept"
    )
    result_df = find_near_duplicates(
        docs_df, SimilarityConfig(width=2), tile_documents=8
    )
    assert_same_rows(result_df, compute_expected_groups(texts, 2))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_numbered_text("w", 0, 100)
    other_text = make_numbered_text("v", 0, 100)
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} end"),
        (4, other_text),
        (4, "same id"),
        (5, "SAME id"),
    ]
    passthrough_rows = [(6, None), (7, None), (8, " "), (None, text), (None, text)]
    docs_df = add_conflicting_columns(
        table(spark, rows + passthrough_rows), "kept count row"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(2, text), (4, other_text), *passthrough_rows],
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert collect_sorted_rows(find_near_duplicates(table(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_near_duplicates_match_sql_on_sample_data(spark, sample_dir):
    result_df = near_duplicate_documents(spark, sample_dir)
    assert_matches_corpus_sql(result_df, NEAR_DUPLICATE_DOCUMENTS_SQL, sample_dir)
