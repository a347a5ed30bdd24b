"""Tests for the generic operators against Python reference implementations."""

import random
from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest

from streakline.operators.graphs import connected_components, page_rank
from streakline.operators.lateness import compute_offset_ranges, with_watermark
from streakline.operators.ordering import number_rows, with_max_before
from streakline.operators.statistics import exact_quantiles
from streakline.plans.queries import zone_flow_rank
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_sorted_rows,
    run_sql,
)


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = random.Random(1).sample(range(10**6), 3000)
    numbered_df = number_rows(
        create_dataframe(spark, [(v,) for v in values], "value int"), ["value"], "n", 0
    )
    assert len(numbered_df.inputFiles()) == 8
    assert collect_sorted_rows(numbered_df) == [
        (value, n) for n, value in enumerate(sorted(values))
    ]


def test_preceding_max_propagates_across_ranges(spark):
    rng = random.Random(2)
    rows, expected = [], []
    for key in "ab":
        positions = sorted(rng.sample(range(-(10**5), 10**6), 200))
        values = [position + rng.randrange(10**5) for position in positions]
        rows += [(key, *pair) for pair in zip(positions, values)]
        expected += [None, *accumulate(values[:-1], max)]
    input_df = create_dataframe(
        spark, rows, "key string, position bigint, value bigint"
    )
    result_df = with_max_before(input_df, "key", "position", "value", "before")
    assert [
        preceding_max for *_, preceding_max in collect_sorted_rows(result_df)
    ] == expected


@pytest.mark.parametrize("carried", [None, 500_000])
def test_watermark_advances_in_offset_order_with_sparse_offsets(spark, carried):
    rng = random.Random(3)
    offsets = [-(2**62), *range(1000), 2**62, 2**62 + 1]
    event_times = [1000 * i - rng.choice([0, 6000, 6001]) for i in range(len(offsets))]
    events_df = create_dataframe(
        spark, list(zip(offsets, event_times)), "msg_offset bigint, last_ms bigint"
    )
    ranges = compute_offset_ranges(events_df)
    assert max(offset_range.trips for offset_range in ranges) < len(offsets) / 8

    max_event_times = [carried, *accumulate(event_times[:-1], max)]
    if carried:
        max_event_times = [max(event_time, carried) for event_time in max_event_times]
    result_df = with_watermark(events_df, ranges, timedelta(seconds=5), carried)
    assert collect_sorted_rows(
        result_df.select("msg_offset", "latest_ms", "is_late")
    ) == [
        (
            offset,
            preceding_max,
            preceding_max is not None and preceding_max - event_time > 5000,
        )
        for offset, event_time, preceding_max in zip(
            offsets, event_times, max_event_times
        )
    ]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    groups = {
        None: rng.normal(0, 1e4, 501),
        "narrow": 1000 + rng.random(400),
        "repeats": rng.integers(-2, 3, 300) * 1.0,
        "far apart": np.array([-1e300, 0.0, 1e-300, 1e300]),
        "single": np.array([7.0]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    input_df = create_dataframe(
        spark, [*rows, ("single", None), ("none", None)], "name string, value double"
    )
    quantiles = {"least": 0, "p25": 0.25, "p90": 0.9, "greatest": 1}
    assert_same_rows(
        exact_quantiles(input_df, ["name"], quantiles),
        [
            (name, *np.quantile(group, list(quantiles.values())))
            for name, group in groups.items()
        ],
    )


@pytest.mark.parametrize("links_per_block", [1000, 40])
def test_connected_components_of_long_chain_star_and_self_loop(spark, links_per_block):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -1)]
    )
    components_df = connected_components(
        create_dataframe(spark, edges, "a bigint, b bigint"), links_per_block
    )
    members = components_df.toPandas().groupby("component")["node"].apply(sorted)
    assert dict(members) == {0: list(range(201)), 1000: list(range(1000, 1100))}


def solve_page_rank(edges: list[tuple], damping: float = 0.85) -> list[tuple]:
    """Solve PageRank as a linear system and return (node, score, out-weight, in-weight) tuples."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] = weight
    transition_weights = np.where(weights.sum(axis=0) > 0, weights, 1)
    coefficients = np.eye(
        num_nodes
    ) - damping * transition_weights / transition_weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(num_nodes, 1 - damping) / num_nodes)
    return list(zip(nodes, scores, weights.sum(axis=0), weights.sum(axis=1)))


def test_page_rank_handles_dangling_nodes_and_cycles(spark):
    edges = [(1, 2, 5), (2, 1, 1), (3, 1, 1), (3, 4, 9), (5, 5, 2), (5, 6, 1)]
    ranks_df = page_rank(
        create_dataframe(spark, edges, "source int, target int, weight bigint")
    )
    assert_same_rows(ranks_df, solve_page_rank(edges))


def test_page_rank_matches_reference_without_broadcast_joins(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges = [
        (node, (node * node + step) % 12, step)
        for node in range(10)
        for step in (1, 2, 7)
    ]
    ranks_df = page_rank(
        create_dataframe(spark, edges, "source int, target int, weight bigint")
    )
    assert_same_rows(ranks_df, solve_page_rank(edges))


def test_zone_flow_rank_matches_reference_page_rank(spark, data_dir):
    edges_sql = """SELECT pulocationid, dolocationid, count(*) FROM trips
        WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL"""
    expected = solve_page_rank(collect_sorted_rows(run_sql(edges_sql, data_dir)))
    assert_same_rows(zone_flow_rank(spark, data_dir), expected)
