"""Tests for mixing sources to target weights."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from streakline.llm.mixing import measure_documents, plan_mix
from streakline.llm.queries import source_mix
from streakline.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    stored,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string, quality double"
WEIGHT_SCHEMA = "source string, weight double"


def compute_expected_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, repeatedly redistributing any excess over the epoch cap."""
    targets, uncapped, remaining = (
        dict.fromkeys(sizes, 0.0),
        set(weights),
        volume * sum(sizes.values()),
    )
    while uncapped and remaining > 1e-9:
        share = remaining / sum(weights[source] for source in uncapped)
        remaining = 0
        for source in list(uncapped):
            requested = targets[source] + share * weights[source]
            cap = max_epochs * sizes[source]
            targets[source], remaining = min(requested, cap), remaining + max(
                requested - cap, 0
            )
            uncapped -= {source} if requested >= cap else set()
    return targets


def assert_mix_near_targets(mix, docs: list[tuple]) -> None:
    by_source = defaultdict(dict)
    for doc_id, text, source in docs:
        by_source[source][doc_id] = len((text or "").encode().split())
    sizes = {source: sum(doc_sizes.values()) for source, doc_sizes in by_source.items()}
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, dict(zip(sorted_sources, cycle([3, 1, 2]))), 1.5, 2
    )
    expected = [
        (doc_id, size, sizes[source], float(targets[source]))
        for source, doc_sizes in by_source.items()
        for doc_id, size in doc_sizes.items()
    ]
    assert_same_rows(mix.drop("taken"), expected)
    sampled_sizes = dict(collect_sorted_rows(mix.select("doc_id", "taken")))
    for source, doc_sizes in by_source.items():
        assert all(
            sampled_sizes[doc_id] in (0, size, 2 * size)
            for doc_id, size in doc_sizes.items()
        )
        assert (
            abs(sum(map(sampled_sizes.get, doc_sizes)) - targets[source])
            <= max(doc_sizes.values()) / 2
        )


def test_mix_repeats_full_epochs_then_samples_remainder_in_key_order(spark):
    rng = random.Random(11)
    sources = rng.choices(
        ["hot", "rare", None, "unlisted", "even"], [60, 1, 10, 5, 20], k=3000
    )
    qualities = rng.choices(
        [0.2, 1.0, 5.0, 0.0, -1.0, None, math.nan, math.inf], k=3000
    )
    rows = [
        (n, "w " * rng.randrange(40), sources[n], qualities[n]) for n in range(3000)
    ]
    rows += [
        *rows[:200],
        (None, "no id", "even", 1.0),
        (None, "none either", "even", 1.0),
    ]
    docs = add_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "size key copies target document epochs"
    )
    weights = {"hot": 2.0, "rare": 5.0, None: 1.0, "even": 1.5}
    measured = materialize(measure_documents(docs, F.col("quality")))
    mix = plan_mix(
        measured,
        table(spark, [*weights.items(), ("absent", 9.0)], WEIGHT_SCHEMA),
        0.8,
        2.5,
    )

    by_key, sizes = defaultdict(list), Counter()
    for row in measured.collect():
        by_key[row.key, row.source].append(row)
        sizes[row.source] += row.size
    targets = compute_expected_targets(sizes, weights, 0.8, 2.5)
    expected = Counter()
    cumulative_sizes = Counter()
    for (_, source), tied_rows in sorted(by_key.items(), key=lambda item: item[0][0]):
        (epochs, remainder), size = divmod(targets[source], sizes[source]), sum(
            r.size for r in tied_rows
        )
        copies = int(epochs) + (cumulative_sizes[source] + size / 2 < remainder)
        cumulative_sizes[source] += size
        expected.update([row.document[:3] for row in tied_rows if row.size] * copies)
    mixed = mix.apply(measured)
    assert mixed.columns == docs.columns
    assert (
        Counter(collect_sorted_rows(mixed.select("doc_id", "text", "source")))
        == expected
    )
    assert {targets[s] // sizes[s] for s in sizes} == {0, 1, 2}


def test_samples_documents_in_proportion_to_quality(spark):
    rows = [(doc_id, "word", "all", 1.0 + 3 * (doc_id % 2)) for doc_id in range(40_000)]
    measured = materialize(
        measure_documents(table(spark, rows, DOCUMENT_SCHEMA), F.col("quality"))
    )
    mix = plan_mix(
        measured, table(spark, [("all", 1.0)], WEIGHT_SCHEMA), volume=0.05, max_epochs=1
    )
    counts_by_quality = dict(
        collect_sorted_rows(mix.apply(measured).groupBy("quality").count())
    )
    assert sum(counts_by_quality.values()) == 2000
    assert counts_by_quality[4.0] / counts_by_quality[1.0] == pytest.approx(4, rel=0.15)


def test_mix_handles_edge_case_texts_and_sources(spark, tmp_path):
    sources = ["b", "B", "", None, "é", "\U0001f600", "～"]
    docs = [(n, EDGE_CASE_TEXTS[n % 9], sources[n % 7]) for n in range(200)] + [
        (-1, None, "a")
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[(id_, text, None, s) for id_, text, s in docs]
    )
    assert_mix_near_targets(source_mix(spark, corpus_dir), docs)


def test_sample_mix_is_deterministic_across_partition_counts(
    spark, sample_dir, configure
):
    mix = source_mix(spark, sample_dir)
    assert_mix_near_targets(
        mix, stored(sample_dir, "documents", "doc_id", "text", "source")
    )
    configure("spark.sql.shuffle.partitions", "3")
    assert_same_rows(source_mix(spark, sample_dir), mix)


def test_empty_table_produces_empty_mix(spark, tmp_path):
    assert source_mix(spark, write_corpus(tmp_path)).isEmpty()
