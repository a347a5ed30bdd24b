"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from streakline.audits.queries import approx_active_pairs, approx_trips_profile
from streakline.operators.sql import ARCHIVE_CTES, PAIR_KEYS, TOPIC
from streakline.plans.queries import approx_streak_quantiles
from streakline.streaming.queries import approx_hot_pairs
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_within_rank_error(sorted_values, estimates, probabilities, relative_error):
    assert list(estimates) == sorted(estimates)
    tolerance = relative_error * len(sorted_values) + 1
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= probability * len(sorted_values)
            <= max_rank + tolerance
        )


def test_trip_profile(spark, data_dir):
    profile = collect_sorted_rows(approx_trips_profile(spark, data_dir))
    assert len(profile) == 5
    for column, count, mean, min_value, *quantiles, max_value in profile:
        finite_values_sql = (
            f"SELECT {column} FROM trips WHERE isfinite({column}::DOUBLE) ORDER BY 1"
        )
        values = run_sql(finite_values_sql, data_dir).column(0).to_pylist()
        assert count == len(values)
        if values:
            assert (min_value, max_value) == (values[0], values[-1])
            assert mean == pytest.approx(sum(values) / count)
            assert_within_rank_error(values, quantiles, [0.25, 0.5, 0.75, 0.99], 0.001)
        else:
            assert {mean, min_value, max_value, *quantiles} == {None}


def test_streak_quantiles(spark, data_dir):
    durations_sql = f"""WITH {ARCHIVE_CTES}
        SELECT pu_location, list_sort(list(session_duration_minutes)) FROM streaks GROUP BY 1"""
    durations_by_zone = dict(collect_sorted_rows(run_sql(durations_sql, data_dir)))
    estimates = collect_sorted_rows(approx_streak_quantiles(spark, data_dir))
    assert [zone for zone, *_ in estimates] == list(durations_by_zone)
    for zone, count, *quantiles, max_duration in estimates:
        assert (count, max_duration) == (
            len(durations_by_zone[zone]),
            durations_by_zone[zone][-1],
        )
        assert_within_rank_error(
            durations_by_zone[zone], quantiles, [0.5, 0.9, 0.99], 0.005
        )


def test_active_pairs(spark, data_dir):
    exact_sql = f"""WITH {ARCHIVE_CTES},
        days AS (SELECT t::DATE AS day, count(*) AS trips FROM archive_events GROUP BY 1)
        SELECT day, trips, count(DISTINCT [{PAIR_KEYS}]) FILTER (t::DATE = day), count(DISTINCT [{PAIR_KEYS}])
        FROM days JOIN archive_events ON t::DATE BETWEEN day - 6 AND day GROUP BY ALL"""
    estimates = collect_sorted_rows(approx_active_pairs(spark, data_dir))
    for estimate, exact in zip(
        estimates, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_hot_pairs(spark, data_dir):
    sql_result = run_sql(
        f"WITH {TOPIC} SELECT {PAIR_KEYS}, count(*) FROM arrivals GROUP BY ALL",
        data_dir,
    )
    exact_counts = {
        (pu, do): count for pu, do, count in collect_sorted_rows(sql_result)
    }
    total = sum(exact_counts.values())
    estimates = collect_sorted_rows(approx_hot_pairs(spark, data_dir))
    expected_hot_pairs = {
        pair for pair, count in exact_counts.items() if count >= 0.005 * total
    }
    assert expected_hot_pairs <= {row[:2] for row in estimates}
    for pu, do, estimate, reported_total in estimates:
        assert reported_total == total
        assert exact_counts[pu, do] >= 0.004 * total
        assert abs(estimate - exact_counts[pu, do]) <= 0.001 * total
