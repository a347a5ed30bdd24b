"""Tests that the models beat their baselines on held-out trips and have no data leakage."""

import math
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from streakline.models.queries import (
    DEFAULT_CUTOFF,
    pair_rhythm_clusters,
    streak_continuation_model,
    streaks_with_filled_tips,
    tip_model,
    zone_demand_forecast,
)
from streakline.operators.sql import ARCHIVE_CTES, GAP, PAIR_KEYS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_sorted_rows,
    run_sql,
    trip,
    write_tables,
)

CASES_CTE = f"""WITH {ARCHIVE_CTES}, cases AS (
    SELECT {PAIR_KEYS}, t AS dropoff_time,
        coalesce(lead(t) OVER (PARTITION BY {PAIR_KEYS} ORDER BY t) <= t + {GAP}, false) AS continued
    FROM (SELECT DISTINCT {PAIR_KEYS}, t FROM archive_events)
)"""
PICKUPS_CTE = """WITH pickups AS (
    SELECT pulocationid AS pu_location, date_trunc('hour', lpep_pickup_datetime) AS hour_start,
        count(*) AS trips
    FROM trips WHERE pulocationid IS NOT NULL GROUP BY ALL
),
levels AS (
    SELECT pu_location, sum(trips) / 576 AS level FROM pickups
    WHERE hour_start >= '2022-08-01' AND hour_start < '2022-08-25' GROUP BY ALL
)"""


def scalar(sql, data_dir):
    return run_sql(sql, data_dir).column(0)[0].as_py()


def write_modified_trips(data_dir, output_dir, transform):
    """Write a copy of the trips table, replacing each row with the rows ``transform`` returns for it."""
    trips = pq.read_table(f"{data_dir}/trips.parquet").to_pylist()
    return write_tables(
        output_dir,
        trips=[tuple(new.values()) for old in trips for new in transform(old)],
    )


def test_tip_model_scores_every_holdout_trip(spark, data_dir):
    scored_df = tip_model(spark, data_dir)
    holdout_sql = f"""WITH {ARCHIVE_CTES}
        SELECT {PAIR_KEYS}, t AS dropoff_time, tip_amount FROM archive_events WHERE t >= '2022-08-25'"""
    assert_matches_sql(scored_df.drop("predicted_tip"), holdout_sql, data_dir)
    assert all(0 <= row[-1] < math.inf for row in collect_sorted_rows(scored_df))


def test_tip_model_beats_mean_baseline(spark, sample_dir, caplog):
    with caplog.at_level("INFO", "streakline"):
        scored_pdf = (
            tip_model(spark, sample_dir)
            .where("tip_amount BETWEEN 0 AND 100")
            .toPandas()
        )
    mean_tip = scalar(
        """SELECT avg(tip_amount) FROM trips
        WHERE tip_amount BETWEEN 0 AND 100 AND lpep_dropoff_datetime < '2022-08-25'""",
        sample_dir,
    )
    mae = [
        (scored_pdf.tip_amount - pred).abs().mean()
        for pred in (scored_pdf.predicted_tip, mean_tip)
    ]
    assert mae[0] <= 0.7 * mae[1]
    assert caplog.records[-1].args[-2:] == pytest.approx(mae)


def test_tip_model_has_no_target_leakage(spark, awkward_dir, tmp_path):
    def overwrite_holdout_tips(row):
        is_holdout = (row["lpep_dropoff_datetime"] or datetime.min) >= DEFAULT_CUTOFF
        return [row | {"tip_amount": 50.0, "total_amount": 99.0} if is_holdout else row]

    modified_dir = write_modified_trips(awkward_dir, tmp_path, overwrite_holdout_tips)
    assert_same_rows(
        *(tip_model(spark, d).drop("tip_amount") for d in (awkward_dir, modified_dir))
    )


def test_missing_tips_are_imputed_from_payment_type_tip_rate(spark, tmp_path):
    def make_paid_trip(minute, payment_type, fare, tip):
        return (*trip(at(minute), None, tip=tip), None, payment_type, fare)

    complete = [
        make_paid_trip(0, "card", 10.0, 2.0),
        make_paid_trip(1, "cash", 10.0, 0.0),
    ]
    incomplete = [
        make_paid_trip(30, "card", 5.0, 1.0),
        make_paid_trip(31, "card", 20.0, None),
        make_paid_trip(32, "cash", 9.0, None),
    ]
    unseen_type = [make_paid_trip(60, "voucher", None, math.nan)]
    data_dir = write_tables(tmp_path, trips=complete + incomplete + unseen_type)
    assert_same_rows(
        streaks_with_filled_tips(spark, data_dir),
        [
            (None, 2, at(30), at(37), 7.0, 2, 1.0, 5.0),
            (None, 2, at(60), at(65), 5.0, 1, None, 1.0),
        ],
    )


def test_continuation_model_scores_every_holdout_dropoff(spark, data_dir):
    scored_df = streak_continuation_model(spark, data_dir)
    holdout_sql = f"{CASES_CTE} SELECT * FROM cases WHERE dropoff_time >= '2022-08-25'"
    assert_matches_sql(scored_df.drop("probability"), holdout_sql, data_dir)
    assert all(0 <= row[-1] <= 1 for row in collect_sorted_rows(scored_df))


def test_continuation_model_beats_base_rate(spark, sample_dir):
    scored_pdf = streak_continuation_model(spark, sample_dir).toPandas()
    base_rate_sql = (
        "SELECT avg(continued::INTEGER) FROM cases WHERE dropoff_time < '2022-08-25'"
    )
    base_rate = scalar(f"{CASES_CTE} {base_rate_sql}", sample_dir)
    brier_scores = [
        ((scored_pdf.continued - pred) ** 2).mean()
        for pred in (scored_pdf.probability, base_rate)
    ]
    assert brier_scores[0] <= 0.95 * brier_scores[1]


def test_continuation_probabilities_ignore_future_trips(spark, awkward_dir, tmp_path):
    horizon = datetime(2022, 8, 25, 0, 2)

    def drop_future_trips(row):
        return [row] if (row["lpep_dropoff_datetime"] or datetime.min) < horizon else []

    expected_df = streak_continuation_model(spark, awkward_dir).where(
        f"dropoff_time < '{horizon}'"
    )
    assert not expected_df.isEmpty()
    actual_df = streak_continuation_model(
        spark, write_modified_trips(awkward_dir, tmp_path, drop_future_trips)
    )
    assert_same_rows(actual_df, expected_df)


def test_demand_forecast_covers_168_hours_per_zone(spark, data_dir):
    forecast_df = zone_demand_forecast(spark, data_dir)
    expected_sql = f"""{PICKUPS_CTE},
    grid AS (
        SELECT pu_location,
            unnest(range(TIMESTAMP '2022-08-25', TIMESTAMP '2022-09-01', INTERVAL 1 HOUR))
                AS hour_start
        FROM levels
    )
    SELECT pu_location, hour_start, coalesce(trips, 0) AS actual_trips
    FROM grid LEFT JOIN pickups USING (pu_location, hour_start)"""
    assert_matches_sql(forecast_df.drop("forecast_trips"), expected_sql, data_dir)
    assert all(0 <= row[-1] < math.inf for row in collect_sorted_rows(forecast_df))


def test_demand_forecast_beats_zone_mean_baseline(spark, large_dir):
    zone_means_pdf = run_sql(
        f"{PICKUPS_CTE} SELECT * FROM levels", large_dir
    ).to_pandas()
    scored_pdf = zone_demand_forecast(spark, large_dir).toPandas().merge(zone_means_pdf)
    predictions = (scored_pdf.forecast_trips, scored_pdf.level)
    mse = [((scored_pdf.actual_trips - pred) ** 2).mean() for pred in predictions]
    assert mse[0] <= 0.8 * mse[1]


def test_demand_forecast_ignores_holdout_trips(spark, awkward_dir, tmp_path):
    def triple_holdout_trips(row):
        return [row] * (
            3 if (row["lpep_pickup_datetime"] or datetime.min) >= DEFAULT_CUTOFF else 1
        )

    data_dirs = (
        awkward_dir,
        write_modified_trips(awkward_dir, tmp_path, triple_holdout_trips),
    )
    assert_same_rows(
        *(zone_demand_forecast(spark, d).drop("actual_trips") for d in data_dirs)
    )


def test_hourly_profile_clusters_are_compact_and_converged(spark, data_dir):
    hours_sql = f"""WITH {ARCHIVE_CTES} SELECT {PAIR_KEYS}, list(hour(t)) FROM archive_events
        WHERE pu_location IS NOT NULL AND do_location IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 20"""
    pairs = collect_sorted_rows(run_sql(hours_sql, data_dir))
    assignments = collect_sorted_rows(pair_rhythm_clusters(spark, data_dir))
    assert [row[:3] for row in assignments] == [
        (pu, do, len(hours)) for pu, do, hours in pairs
    ]
    if not pairs:
        return
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, _, hours in pairs]
    )
    peak_hours, labels, distances = map(
        np.array, zip(*(row[3:] for row in assignments))
    )
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    assigned_dist = np.linalg.norm(
        profiles - [centroids[label] for label in labels], axis=1
    )
    nearest_dist = np.min(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in centroids.values()
        ],
        0,
    )
    assert set(labels) <= {0, 1, 2, 3}
    assert list(peak_hours) == list(profiles.argmax(axis=1))
    assert distances == pytest.approx(assigned_dist)
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
    assert (assigned_dist**2).sum() <= 0.95 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
