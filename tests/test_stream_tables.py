"""Tests for the streaming jobs that update tables, across multiple micro-batches and restarts."""

import os
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from streakline.operators.messages import decode_trips
from streakline.schema import PAIR_KEYS, STREAK_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from streakline.sources.tables import load_table, stream_parquet, table_path
from streakline.sources.topics import FolderTopic
from streakline.storage.tables import AppendTable, BatchId
from streakline.streaming import sql
from streakline.streaming.ingest import DistinctTripsJob, IngestJob
from streakline.streaming.monitors import HotPairsJob, MetricsJob
from streakline.streaming.queries import stream_tumbling_pair_totals
from streakline.streaming.replay import ReplayJob
from streakline.streaming.source import StatementJob
from streakline.streaming.windows import (
    WindowTableJob,
    compute_district_arrivals,
    compute_pair_totals,
)
from tests import brute_force
from tests.support import (
    NOON,
    append_messages,
    to_arrow_table,
    assert_matches_sql,
    at,
    collect_sorted_rows,
    count_written_rows,
    trip,
    write_tables,
)


def run_until_failure_after_processing(job, monkeypatch):
    """Fail the first micro-batch after its writes complete, so the next run reprocesses it."""
    original_process = job.process

    def process_then_fail(*args):
        original_process(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(job, "process", process_then_fail)
        job.run()


def test_ingest_writes_each_message_exactly_once(topic, send, tmp_path, monkeypatch):
    job = IngestJob(topic, f"{tmp_path}/tables", f"{tmp_path}/state")
    append_messages(topic, [(-3, NOON, " "), (-2, NOON, "[]"), (-1, NOON, "{}")])
    send(trip(at(9)))
    run_until_failure_after_processing(job, monkeypatch)
    send(trip(at(0)))
    job.run()
    assert collect_sorted_rows(job.trips.read()) == [
        (0, *trip(at(9))),
        (1, *trip(at(0))),
    ]
    assert collect_sorted_rows(job.quarantine.read()) == [
        (-3, " ", "blank"),
        (-2, "[]", "malformed"),
        (-1, "{}", "no_dropoff"),
    ]


def test_resent_trips_are_deduplicated_across_restarts(
    topic, awkward_dir, tmp_path, monkeypatch
):
    messages = brute_force.read_trip_messages(awkward_dir)
    job = DistinctTripsJob(topic, f"{tmp_path}/distinct", f"{tmp_path}/state")
    append_messages(topic, messages[:300])
    run_until_failure_after_processing(job, monkeypatch)
    for batch in (
        messages[300:],
        [(offset + 2**60, *rest) for offset, *rest in messages],
    ):
        append_messages(topic, batch)
        job.run()
        assert_matches_sql(
            job.table.read(), sql.STREAM_DROP_RESENT_TRIPS_SQL, awkward_dir
        )


def test_metrics_accumulate_across_batches(
    sliced_topic, awkward_dir, state_dir, monkeypatch
):
    job = MetricsJob(sliced_topic, state_dir)
    run_until_failure_after_processing(job, monkeypatch)
    assert not job.read().isEmpty()
    job.run()
    assert_matches_sql(job.read(), sql.STREAM_INGEST_METRICS_SQL, awkward_dir)


def test_hot_pairs_are_detected_with_limited_counters(
    sliced_topic, awkward_dir, state_dir, monkeypatch
):
    job = HotPairsJob(sliced_topic, state_dir, counters=12)
    run_until_failure_after_processing(job, monkeypatch)
    job.run()
    trips = brute_force.trips_in(brute_force.read_trip_messages(awkward_dir))
    exact_counts = Counter(row[2:4] for row in trips)
    hot_pairs = collect_sorted_rows(job.read(share=0.1))
    assert job.summary.read().count() <= 12 < len(exact_counts)
    assert {
        pair for pair in exact_counts if exact_counts[pair] >= 0.1 * len(trips)
    } <= {r[:2] for r in hot_pairs}
    for pu, do, estimate, total in hot_pairs:
        assert (
            total == len(trips) and 0 <= exact_counts[pu, do] - estimate <= total / 12
        )


def test_hourly_totals_are_updated_by_later_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    trips_df = stream_parquet(
        spark, table_path(awkward_dir, "trips"), TRIP_SCHEMA, files_per_batch=1
    )
    job = WindowTableJob(
        compute_pair_totals(trips_df),
        PAIR_KEYS,
        f"{tmp_path}/totals",
        f"{tmp_path}/state",
    )
    run_until_failure_after_processing(job, monkeypatch)
    job.run()
    assert job.table.latest().number == 2
    assert_matches_sql(
        job.table.read(), sql.STREAM_TUMBLING_PAIR_TOTALS_SQL, awkward_dir
    )


def test_district_arrivals_are_updated_by_later_batches(
    spark, sliced_topic, awkward_dir, tmp_path
):
    zones_df = load_table(spark, awkward_dir, "zones")
    arrivals_df = compute_district_arrivals(
        decode_trips(sliced_topic.stream()), zones_df
    )
    job = WindowTableJob(
        arrivals_df, ["do_district"], f"{tmp_path}/arrivals", f"{tmp_path}/state"
    )
    job.run()
    assert_matches_sql(
        job.table.read(), sql.STREAM_SLIDING_DISTRICT_ARRIVALS_SQL, awkward_dir
    )


def test_deduplication_keeps_first_occurrence_in_table_written_in_parallel(
    spark, awkward_dir, tmp_path
):
    topic = FolderTopic(
        spark, table_path(awkward_dir, "trip_messages"), files_per_batch=1
    )
    job = DistinctTripsJob(topic, f"{tmp_path}/distinct", f"{tmp_path}/state")
    job.run()
    assert len(job.table.batches()) == 2
    assert_matches_sql(job.read(), sql.STREAM_DROP_RESENT_TRIPS_SQL, awkward_dir)


def test_file_with_old_mtime_is_processed_after_restart(spark, tmp_path):
    data_dir = write_tables(tmp_path, trips=[trip(at(0))])
    work_dir = f"{tmp_path}/work"
    stream_tumbling_pair_totals(spark, data_dir, work_dir)
    pq.write_table(
        to_arrow_table([trip(at(1))], TRIP_SCHEMA),
        tmp_path / "trips.parquet/old.parquet",
    )
    os.utime(tmp_path / "trips.parquet/old.parquet", (1, 1))
    assert (
        stream_tumbling_pair_totals(spark, data_dir, work_dir).first().trip_count == 2
    )


def test_write_amplification_is_bounded_across_sixteen_batches(
    spark, sample_dir, tmp_path, configure
):
    topic = FolderTopic(spark, f"{tmp_path}/topic", files_per_batch=1)
    messages_df = load_table(spark, sample_dir, "trip_messages")
    configure("spark.sql.files.maxRecordsPerFile", str(messages_df.count() // 16 + 1))
    topic.append(messages_df, BatchId.unique())
    configure("spark.sql.files.maxRecordsPerFile", "0")
    configure("spark.sql.shuffle.partitions", "2")

    hourly_job = WindowTableJob(
        compute_pair_totals(decode_trips(topic.stream())),
        PAIR_KEYS,
        f"{tmp_path}/hours",
        f"{tmp_path}/state",
    )
    hourly_job.run()
    assert hourly_job.table.latest().number >= 16
    assert (
        count_written_rows(tmp_path / "hours") <= 1.1 * hourly_job.table.read().count()
    )

    streaks_table = AppendTable(spark, f"{tmp_path}/replay/results", STREAK_SCHEMA)
    ReplayJob(topic, streaks_table, f"{tmp_path}/replay").run()
    assert count_written_rows(tmp_path / "replay") <= 2.1 * streaks_table.read().count()


def test_sql_result_on_streaming_view_is_updated_each_batch(
    spark, topic, send, tmp_path, caplog
):
    statement = "SELECT hour(lpep_dropoff_datetime) AS hour, count(*) AS n FROM rides GROUP BY ALL"
    with caplog.at_level("INFO", "streakline"):
        job = StatementJob(
            topic, statement, f"{tmp_path}/result", f"{tmp_path}/state", "rides"
        )
    assert f"table rides reads {topic} with delay 0:00:05" in caplog.text
    assert spark.table("rides").isStreaming and spark.table("rides").columns == list(
        TRIP_COLUMNS
    )
    query = job.start(every=timedelta(milliseconds=50))
    try:
        for dropoff, expected in [
            (at(90), [(13, 1)]),
            (at(days=-400), [(12, 1), (13, 1)]),
        ]:
            send(trip(dropoff))
            query.processAllAvailable()
            assert collect_sorted_rows(job.table.read()) == expected
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


def test_streaming_view_watermark_closes_windows(topic, send, tmp_path):
    statement = """SELECT window.start, count(*) AS n FROM trip_stream
        GROUP BY window(lpep_dropoff_datetime, '1 hour')"""
    send(trip(at(0)), trip(at(1)), trip(at(60, seconds=5)))
    job = StatementJob(
        topic, statement, f"{tmp_path}/result", f"{tmp_path}/state", mode="append"
    )
    job.run()
    assert collect_sorted_rows(job.table.read()) == [(NOON, 2)]
