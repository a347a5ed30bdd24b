"""Tests for the streak jobs across multiple micro-batches, restarts and failures."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from streakline.audits.sql import LATE_MESSAGES_SQL
from streakline.schema import STREAK_SCHEMA, TRIP_SCHEMA
from streakline.sources.topics import open_archived_topic
from streakline.storage.tables import AppendTable
from streakline.streaming import sql
from streakline.streaming.alerts import ALERT_SCHEMA, AlertJob
from streakline.streaming.job import count_dropped_by_watermark
from streakline.streaming.live import LiveStreakJob
from streakline.streaming.queries import stream_streaks_with_stragglers
from streakline.streaming.replay import ReplayJob
from streakline.streaming.sinks import Leaderboard
from streakline.streaming.streaks import LenientStreakJob, StreakJob
from tests import brute_force
from tests.support import (
    append_messages,
    as_messages,
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_sorted_rows,
    run_sql,
    trip,
)


@pytest.fixture
def table(spark, tmp_path):
    return AppendTable(spark, f"{tmp_path}/streaks", STREAK_SCHEMA)


def collect_streak_bounds(streaks_df):
    return collect_sorted_rows(
        streaks_df.select("pu_location", "session_start", "session_end", "trip_count")
    )


def test_results_are_independent_of_batch_boundaries(
    sliced_topic, awkward_dir, table, state_dir
):
    job = StreakJob(sliced_topic, table, state_dir)
    job.run()
    assert job.state_table.latest().number >= 5
    assert_matches_sql(table.read(), sql.STREAM_SESSION_STREAKS_SQL, awkward_dir)
    assert_matches_sql(job.open_streaks(), sql.STREAM_OPEN_STREAKS_SQL, awkward_dir)
    assert (
        job.load().progress.dropped_trips
        == run_sql(LATE_MESSAGES_SQL, awkward_dir).num_rows
    )


def test_table_written_in_parallel_is_batched_by_offset_consistently_after_failure(
    spark, awkward_dir, table, state_dir, monkeypatch
):
    topic = open_archived_topic(spark, awkward_dir)
    original_append = table.append
    total_bytes = sum(path.stat().st_size for path in Path(topic.path).iterdir())

    def append_then_fail(df, batch_id):
        original_append(df, batch_id)
        if batch_id.number == 2:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(
            "streakline.sources.topics.batch_bytes", lambda _: total_bytes // 4 + 1
        )
        patch.setattr(table, "append", append_then_fail)
        StreakJob(topic, table, state_dir).run()
    job = StreakJob(topic, table, state_dir)
    job.run()
    assert job.state_table.latest().number == 4
    assert_matches_sql(table.read(), sql.STREAM_SESSION_STREAKS_SQL, awkward_dir)


@pytest.mark.parametrize("job_type", [StreakJob, LenientStreakJob, LiveStreakJob])
def test_each_job_type_logs_source_on_startup(
    topic, table, state_dir, caplog, job_type
):
    with caplog.at_level("INFO", "streakline"):
        job_type(topic, table, state_dir).run()
    assert f"reading {topic} with delay 0:00:05 and gap 0:05:00" in caplog.text
    assert f"source schema: {TRIP_SCHEMA}" in caplog.text


def test_passenger_total_int32_overflow_is_logged(
    topic, send, table, state_dir, caplog
):
    send(trip(at(0), passengers=2**31 - 1), trip(at(1)), trip(at(30)))
    StreakJob(topic, table, state_dir).run()
    assert table.read().first().total_passengers is None
    assert "1 streaks have more passengers than 32 bits hold" in caplog.text


def test_running_job_emits_streak_after_watermark_passes_session_end(
    topic, send, table, state_dir
):
    job = StreakJob(topic, table, state_dir)
    query = job.start(every=timedelta(milliseconds=50))
    try:
        send(trip(at(0)), trip(at(5, seconds=5), 9))
        query.processAllAvailable()
        assert table.read().isEmpty() and job.open_streaks().count() == 2

        send(trip(at(5)), trip(at(5, milliseconds=-1)), trip(at(10, seconds=5.001), 9))
        query.processAllAvailable()
        assert collect_streak_bounds(table.read()) == [(1, at(0), at(10), 2)]
        assert {row.pu_location for row in job.open_streaks().collect()} == {9}
        assert job.load().progress.dropped_trips == 1
    finally:
        query.stop()


def test_restart_restores_offset_watermark_and_open_streaks(
    topic, send, table, state_dir
):
    send(trip(at(0)), trip(at(4)))
    StreakJob(topic, table, state_dir).run()
    send(trip(at(3)), trip(at(8)), trip(at(60)))
    for _ in range(2):
        job = StreakJob(topic, table, state_dir)
        job.run()
        assert collect_streak_bounds(table.read()) == [(1, at(0), at(13), 3)]
        assert job.load().progress.trips == 5
    with pytest.raises(ValueError, match="was built with"):
        StreakJob(topic, table, state_dir, gap=timedelta(minutes=1))


@pytest.mark.parametrize("failing_step", ["advance", "save"])
def test_failure_after_write_does_not_lose_or_duplicate_streaks(
    topic, send, table, state_dir, monkeypatch, failing_step
):
    send(trip(at(0), None, None), trip(at(30)))
    job = StreakJob(topic, table, state_dir)
    original_step = getattr(job, failing_step)

    def step_then_fail(*args):
        original_step(*args)
        raise OSError("power cut")

    monkeypatch.setattr(job, failing_step, step_then_fail)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.run()
    send(trip(at(31)), trip(at(60)))
    StreakJob(topic, table, state_dir).run()
    assert collect_streak_bounds(table.read()) == [
        (None, at(0), at(5), 1),
        (1, at(30), at(36), 2),
    ]


def test_batch_recovers_from_lost_shuffle_output_and_cached_blocks(
    spark, awkward_dir, table, state_dir, monkeypatch
):
    original_append = table.append
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def simulate_executor_loss_then_append(*args):
        executor_id = spark_env.executorId()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(executor_id)
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        original_append(*args)

    monkeypatch.setattr(table, "append", simulate_executor_loss_then_append)
    job = StreakJob(open_archived_topic(spark, awkward_dir), table, state_dir)
    job.run()
    assert_matches_sql(table.read(), sql.STREAM_SESSION_STREAKS_SQL, awkward_dir)
    assert_matches_sql(job.open_streaks(), sql.STREAM_OPEN_STREAKS_SQL, awkward_dir)


def test_decreasing_offsets_fail_the_job(topic, table, state_dir):
    job = StreakJob(topic, table, state_dir)
    append_messages(topic, as_messages([trip(at(0))], first_offset=10))
    job.run()
    append_messages(topic, as_messages([trip(at(1))], first_offset=3))
    with pytest.raises(StreamingQueryException, match="offset 3 after offset 10"):
        job.run()


def test_leaderboard_is_updated_across_batches(
    spark, sliced_topic, awkward_dir, tmp_path
):
    leaderboard = Leaderboard(spark, f"{tmp_path}/leaders")
    StreakJob(sliced_topic, leaderboard, f"{tmp_path}/state").run()
    assert_matches_sql(leaderboard.read(), sql.STREAM_PAIR_LEADERBOARD_SQL, awkward_dir)


def test_replay_includes_every_trip_across_batches(
    sliced_topic, awkward_dir, table, state_dir
):
    ReplayJob(sliced_topic, table, state_dir).run()
    assert_matches_sql(table.read(), sql.STREAM_REPLAY_STREAKS_SQL, awkward_dir)
    with pytest.raises(ValueError, match="has finished"):
        ReplayJob(sliced_topic, table, state_dir).run()


def test_streaks_with_late_trips_match_brute_force(spark, data_dir):
    trips = brute_force.trips_in(brute_force.read_trip_messages(data_dir))
    expected, _ = brute_force.compute_streaks_with_late_trips(trips)
    assert_same_rows(stream_streaks_with_stragglers(spark, data_dir), expected)


@pytest.mark.parametrize("batches", [1, 4])
def test_lenient_job_handles_heavily_out_of_order_trips(
    topic, send, table, state_dir, configure, batches
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(batches)
    current_minute = 0
    trips = []
    for _ in range(4000):
        current_minute += rng.choice(
            [0, 0, 0, 1, 1, 2, 6] if rng.random() < 0.4 else [0]
        )
        lag_minutes = rng.choice([0, 0, rng.randrange(8), rng.randrange(25)])
        dropoff = at(current_minute - lag_minutes, seconds=rng.choice([0, 5]))
        trips.append(trip(dropoff, rng.choice([1, None])))
    job = LenientStreakJob(topic, table, state_dir)
    batch_size = len(trips) // batches
    for start in range(0, len(trips), batch_size):
        send(*trips[start : start + batch_size])
        job.run()
    job.close_all()
    job.close_all()
    expected, dropped_count = brute_force.compute_streaks_with_late_trips(trips)
    assert_same_rows(table.read(), expected)
    assert job.load().progress.dropped_trips == dropped_count


def test_alert_is_emitted_once_while_streak_is_open(spark, topic, send, tmp_path):
    alerts_table = AppendTable(spark, f"{tmp_path}/alerts", ALERT_SCHEMA)
    job = AlertJob(topic, alerts_table, f"{tmp_path}/state")
    send(*(trip(at(minute)) for minute in (0, 5, 10, 12)), trip(at(15, seconds=3)))
    job.run()
    assert alerts_table.read().isEmpty()
    assert collect_sorted_rows(job.pending_alerts()) == [
        (1, 2, at(0), at(15, seconds=3), 5)
    ]

    for trips in (
        [trip(at(15)), trip(at(15)), trip(at(16))],
        [trip(at(20)), trip(at(90))],
    ):
        send(*trips)
        job.run()
        assert collect_sorted_rows(alerts_table.read()) == [(1, 2, at(0), at(15), 6)]
        assert job.pending_alerts().isEmpty()


def test_alerts_match_sql_across_batches(spark, sliced_topic, awkward_dir, tmp_path):
    alerts_table = AppendTable(spark, f"{tmp_path}/alerts", ALERT_SCHEMA)
    job = AlertJob(sliced_topic, alerts_table, f"{tmp_path}/state")
    job.run()
    all_alerts_df = alerts_table.read().unionByName(job.pending_alerts())
    assert_matches_sql(all_alerts_df, sql.STREAM_STREAK_ALERTS_SQL, awkward_dir)


def test_live_job_closes_streaks_up_to_final_watermark(
    spark, data_dir, table, state_dir
):
    trips = brute_force.trips_in(brute_force.read_trip_messages(data_dir))
    watermark = max((row[1] for row in trips), default=at(0)) - timedelta(seconds=5)
    closed_streaks = [
        streak
        for streak in brute_force.compute_streaks(trips)
        if streak[3] <= watermark
    ]
    LiveStreakJob(open_archived_topic(spark, data_dir), table, state_dir).run()
    assert_same_rows(table.read(), closed_streaks)


def test_live_job_merges_streaks_across_batches_and_drops_late_trips(
    topic, send, table, state_dir
):
    query = LiveStreakJob(topic, table, state_dir).start(
        every=timedelta(milliseconds=50)
    )
    try:
        for minutes in ([0, 3], [8, 40], [1, 90]):
            send(*(trip(at(minute)) for minute in minutes))
            query.processAllAvailable()
        assert count_dropped_by_watermark(query) == 1
    finally:
        query.stop()
    assert collect_streak_bounds(table.read()) == [
        (1, at(0), at(13), 3),
        (1, at(40), at(45), 1),
    ]
