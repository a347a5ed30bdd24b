"""Tests that physical plans scale to large and skewed inputs."""

import re
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from streakline.audits import queries as audits
from streakline.functions import clock
from streakline.operators.instants import count_waits, aggregate_dropoff_instants
from streakline.operators.streaks import aggregate_by_slot, to_trip_spans
from streakline.plans import queries as plans
from streakline.plans.membership import label_trips
from streakline.plans.sql import TRIP_STREAK_MEMBERSHIP_SQL
from streakline.schema import DEFAULT_GAP, DROPOFF, TRIP_SCHEMA
from streakline.sources.tables import load_trips
from tests.support import (
    NOON,
    assert_matches_sql,
    at,
    create_dataframe,
    collect_sorted_rows,
    trip,
)


@pytest.fixture
def plan_of(spark, awkward_dir, capsys, configure):
    """Return a function that captures a query's physical plan as text."""
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain_query(query, condition: str = "true") -> str:
        query(spark, awkward_dir).where(condition).explain()
        return capsys.readouterr().out

    return explain_query


def test_hot_pair_is_preaggregated_into_slots_before_sorting(spark):
    single_trip_df = create_dataframe(spark, [trip(NOON)], TRIP_SCHEMA)
    dropoff_ms = F.explode(
        F.sequence(F.lit(0), F.lit(clock.DAY_MS - 1), F.lit(clock.SECOND_MS))
    )
    skewed_df = single_trip_df.withColumn("ms", dropoff_ms).withColumn(
        DROPOFF, clock.from_epoch_ms("ms")
    )
    slots_df = aggregate_by_slot(to_trip_spans(skewed_df), DEFAULT_GAP)
    assert tuple(slots_df.select(F.count("*"), F.sum("trip_rows")).first()) == (
        288,
        86_400,
    )


@pytest.mark.parametrize("crowded_above", [0, 2])
def test_trip_labels_are_independent_of_skew_threshold(
    spark, awkward_dir, crowded_above
):
    labelled_df = label_trips(
        load_trips(spark, awkward_dir), crowded_above=crowded_above
    )
    assert_matches_sql(labelled_df, TRIP_STREAK_MEMBERSHIP_SQL, awkward_dir)


@pytest.mark.parametrize(
    "query",
    [
        plans.session_streaks,
        plans.pair_streak_summary,
        plans.streak_record_history,
        plans.unusual_streaks,
        plans.daily_streak_coverage,
    ],
)
def test_per_pair_queries_reuse_the_two_streak_shuffles(plan_of, query):
    *stages, scan_stage = plan_of(query).split("Exchange ")
    assert len(stages) == 2 and "partial_min" in scan_stage


def test_deduplicated_trips_are_preaggregated_only_for_long_slots(plan_of):
    _, _, slot_exchange, scan_stage = plan_of(plans.streaks_without_repeats).split(
        "Exchange "
    )
    partitioning, shuffle_input, *_ = slot_exchange.splitlines()
    assert "pu_location" in partitioning and "first_ms" in partitioning
    assert "partial_" not in shuffle_input and "partial_count" in scan_stage

    long_gap_query = partial(plans.streaks_without_repeats, gap=timedelta(hours=1))
    assert "partial_min" in plan_of(long_gap_query).split("Exchange ")[2]


def test_wait_computation_reuses_dropoff_aggregation_shuffle(plan_of):
    *stages, scan_stage = plan_of(plans.pair_gap_profile).split("Exchange ")
    partitioning = scan_stage.splitlines()[0]
    assert len(stages) == 2
    assert "pu_location" in partitioning and "first_ms" in partitioning


@pytest.mark.parametrize("chunk_ms", [None, clock.HOUR_MS])
def test_hot_pair_is_preaggregated_into_wait_counts(spark, chunk_ms):
    skewed_df = create_dataframe(
        spark, [trip(at(seconds=second)) for second in range(7200)] * 2, TRIP_SCHEMA
    )
    waits_df = count_waits(aggregate_dropoff_instants(skewed_df, chunk_ms)).select(
        "wait_ms", "waits"
    )
    assert collect_sorted_rows(waits_df) == [
        (0, 3600),
        (0, 3600),
        (1000, 1),
        (1000, 3599),
        (1000, 3599),
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(plans.daily_streak_coverage, "pu_location = 57")
    assert "EqualTo(pulocationid,57)" in plan
    columns = re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2])
    assert columns == [DROPOFF, "pulocationid", "dolocationid"]


def test_top_streaks_avoids_global_sort(plan_of):
    plan = plan_of(plans.top_streaks)
    assert "TakeOrderedAndProject(limit=10" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        plans.longest_streaks,
        plans.streak_clusters,
        plans.trip_streak_membership,
        plans.district_streaks,
        plans.peak_open_streaks,
        plans.pair_busiest_window,
        plans.opposite_streak_overlaps,
        audits.late_messages,
        audits.watermark_jumps,
        audits.daily_trip_profile,
        audits.publish_reconciliation,
    ],
)
def test_plans_avoid_single_partition_shuffles_and_cross_joins(
    plan_of, query, monkeypatch
):
    def explain_and_write(writer, path):
        writer._df.explain()
        writer.save(path, format="parquet")

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    explain_output = plan_of(query)
    assert "Exchange" in explain_output
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin", explain_output
    )


@pytest.mark.parametrize(
    "query", [audits.message_field_health, audits.publish_reconciliation]
)
def test_payload_is_parsed_once(plan_of, query):
    assert plan_of(query).count("from_json(") == 1
