"""Property-based tests for streak invariants."""

from datetime import timedelta
from itertools import groupby, pairwise

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from streakline import find_streaks
from streakline.operators.streaks import (
    SPAN_COLUMNS,
    spans_to_streaks,
    merge_spans,
    to_trip_spans,
)
from streakline.schema import DEFAULT_GAP, TRIP_SCHEMA
from tests.brute_force import compute_streaks
from tests.support import (
    assert_same_rows,
    at,
    create_dataframe,
    collect_sorted_rows,
    trip,
)

dropoffs = st.builds(at, st.integers(-30, 30), milliseconds=st.integers(-1, 1))
zones = st.sampled_from([1, None])
tips = st.sampled_from([None, -1.0, 2.5])
trip_lists = st.lists(
    st.builds(trip, dropoffs, zones, tip=tips), min_size=5, max_size=30
)

# Each example runs a Spark job, so limit the number of examples and disable shrinking.
fast_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


@fast_settings
@given(trip_lists, st.integers(1, 10))
def test_streaks_cover_all_trips_and_are_disjoint(spark, rows, gap_minutes):
    streaks = collect_sorted_rows(
        find_streaks(
            create_dataframe(spark, rows, TRIP_SCHEMA), timedelta(minutes=gap_minutes)
        )
    )
    assert sum(streak[5] for streak in streaks) == len(rows)
    for _, pair_streaks in groupby(streaks, key=lambda streak: streak[:2]):
        bounds = [streak[2:4] for streak in pair_streaks]
        assert all(end < next_start for (_, end), (next_start, _) in pairwise(bounds))


@fast_settings
@given(trip_lists, trip_lists)
def test_merging_streaks_matches_full_recompute(spark, left_rows, right_rows):
    def build_merged_spans(rows):
        spans_df = to_trip_spans(create_dataframe(spark, rows, TRIP_SCHEMA))
        return merge_spans(spans_df, DEFAULT_GAP).select(*SPAN_COLUMNS)

    merged_df = merge_spans(
        build_merged_spans(left_rows).union(build_merged_spans(right_rows)), DEFAULT_GAP
    )
    assert_same_rows(
        spans_to_streaks(merged_df, DEFAULT_GAP),
        compute_streaks(left_rows + right_rows),
    )
