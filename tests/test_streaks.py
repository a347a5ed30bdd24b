"""Tests for sessionizing trips into streaks and ranking the results."""

import math
import random
from datetime import timedelta

import pytest

from streakline import find_streaks, rank_pairs, rank_streaks
from streakline.operators.ranking import longest
from streakline.plans.groupings import streaks_of_distinct_trips
from streakline.plans.pairs import compute_wait_profile
from streakline.plans.queries import longest_streaks, trips_projection
from streakline.schema import TRIP_SCHEMA
from tests.brute_force import compute_streaks
from tests.support import (
    assert_same_rows,
    at,
    create_dataframe,
    collect_sorted_rows,
    trip,
)


def streaks(spark, trips, **options):
    return find_streaks(create_dataframe(spark, trips, TRIP_SCHEMA), **options)


def collect_streak_bounds(streaks_df):
    return collect_sorted_rows(
        streaks_df.select("session_start", "session_end", "trip_count")
    )


def test_wait_equal_to_session_gap_extends_streak(spark):
    result = streaks(
        spark, [trip(at(minute)) for minute in (0, 3, 8, 12, 18, 45, 48, 52)]
    )
    assert collect_streak_bounds(result) == [
        (at(0), at(17), 4),
        (at(18), at(23), 1),
        (at(45), at(57), 3),
    ]


def test_timestamps_are_truncated_to_milliseconds_before_comparison(spark):
    timestamps = [at(0), at(5, microseconds=999), at(10, milliseconds=1)]
    assert collect_streak_bounds(streaks(spark, list(map(trip, timestamps)))) == [
        (at(0), at(10), 2),
        (at(10, milliseconds=1), at(15, milliseconds=1), 1),
    ]


def test_handles_null_and_non_finite_values(spark):
    trips = [
        trip(None),
        trip(
            at(0), None, passengers=None, distance=math.nan, tip=math.inf, pickup=None
        ),
        trip(at(1), tip=None),
        trip(at(2), tip=-3.0),
    ]
    assert collect_sorted_rows(streaks(spark, trips)) == [
        (None, 2, at(0), at(5), 5.0, 0, None, None, None, None),
        (1, 2, at(1), at(7), 6.0, 2, 2, 2.0, -3.0, -3.0),
    ]


def test_passenger_total_is_null_on_int32_overflow(spark):
    result = streaks(spark, [trip(at(0), passengers=2**31 - 1)] * 2)
    assert collect_sorted_rows(result.select("trip_count", "total_passengers")) == [
        (2, None)
    ]


def test_filters_on_session_bounds_apply_after_sessionization(spark):
    result = streaks(spark, [trip(at(minute)) for minute in (0, 3, 20)])
    assert collect_streak_bounds(result.where("session_duration_minutes > 5")) == [
        (at(0), at(8), 2)
    ]
    assert collect_streak_bounds(result.where(f"session_start >= '{at(1)}'")) == [
        (at(20), at(25), 1)
    ]


@pytest.mark.parametrize("seconds", [0.001, 7, 300, 5000])
def test_streaks_match_brute_force_across_gap_durations(spark, seconds):
    rng = random.Random(seconds)
    gap = timedelta(seconds=seconds)
    trips = [
        trip(
            at(seconds=rng.randrange(600) * max(seconds / 4, 0.001)),
            rng.choice([1, None]),
        )
        for _ in range(400)
    ]
    assert_same_rows(streaks(spark, trips, gap=gap), compute_streaks(trips, gap))


@pytest.mark.parametrize("minutes", [5, 100])
def test_trips_are_deduplicated_after_normalization(spark, minutes):
    gap = timedelta(minutes=minutes)
    dropoff_only_trip = trip(at(0), None, None, None, None, None, None)
    distinct = [
        dropoff_only_trip,
        trip(at(0), tip=0.0),
        trip(at(0)),
        trip(at(70)),
        trip(at(milliseconds=1)),
    ]
    distinct += [
        trip(at(0), **{field: None}) for field in ("passengers", "distance", "pickup")
    ]
    duplicates = [
        dropoff_only_trip,
        trip(at(0), None, None, None, math.nan, -math.inf, None),
        trip(at(0), tip=-0.0),
        trip(at(microseconds=999), pickup=at(microseconds=1)),
        trip(at(0), pickup=None),
    ]
    trips_df = create_dataframe(
        spark, [*duplicates, *distinct, trip(None), trip(None)], TRIP_SCHEMA
    )
    result = streaks_of_distinct_trips(trips_df, gap)
    assert_same_rows(result.drop("repeats_removed"), compute_streaks(distinct, gap))
    duplicate_counts_df = result.where("repeats_removed != 0").select(
        "pu_location", "repeats_removed"
    )
    assert collect_sorted_rows(duplicate_counts_df) == [(None, 2), (1, 3)]


def test_wait_profile_spans_empty_hours_and_includes_duplicates_and_null_zones(spark):
    trips = [trip(at(minute), None) for minute in (0, 0, 5, 59, 60, 300)]
    trips += [trip(None, None), trip(at(0), 7), trip(at(0)), trip(at(microseconds=999))]
    assert_same_rows(
        compute_wait_profile(create_dataframe(spark, trips, TRIP_SCHEMA)),
        [(None, 2, 5, 300.0, 9936.0, 14400.0, 0.6), (1, 2, 1, 0.0, 0.0, 0.0, 1.0)],
    )


def test_session_gap_must_be_positive(spark):
    with pytest.raises(ValueError, match="gap"):
        streaks(spark, [trip(at(0))], gap=timedelta(0))


def test_ties_are_ranked_by_start_then_zones_with_nulls_first(spark):
    trips = [
        trip(at(60), 9),
        trip(at(61), 9),
        trip(at(30), 1),
        trip(at(0), 9),
        trip(at(0), None),
    ]
    result = streaks(spark, trips)
    expected = [(1, 9), (2, None), (3, 9), (4, 1)]
    assert (
        collect_sorted_rows(rank_streaks(result).select("streak_rank", "pu_location"))
        == expected
    )
    assert (
        collect_sorted_rows(longest(result, 2).select("streak_rank", "pu_location"))
        == expected[:2]
    )
    pairs_df = rank_pairs(result).select("pair_rank", "pu_location")
    assert collect_sorted_rows(pairs_df) == [(1, 9), (2, None), (3, 1)]


def test_source_and_ranking_are_registered_as_views(spark, awkward_dir):
    trips_df = trips_projection(spark, awkward_dir)
    ranking_df = longest_streaks(spark, awkward_dir)
    assert spark.sql("SELECT count(*) FROM trip_source").first()[0] == trips_df.count()
    top_streak_df = spark.sql("SELECT * FROM longest_streaks WHERE streak_rank = 1")
    assert top_streak_df.collect() == ranking_df.orderBy("streak_rank").take(1)
