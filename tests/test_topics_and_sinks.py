"""Tests for topics and the sinks that write closed streaks."""

import json
import os
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from streakline.jobs.publish import check_topic
from streakline.schema import MESSAGE_SCHEMA, STREAK_COLUMNS, STREAK_SCHEMA
from streakline.sources.topics import KafkaTopic, open_archived_topic, open_topic
from streakline.storage.scratch import materialize
from streakline.storage.tables import BatchId
from streakline.streaming.console import ConsoleSink
from streakline.streaming.monitors import MetricsJob
from streakline.streaming.queries import (
    stream_streaks_to_console,
    stream_streaks_to_topic,
)
from streakline.streaming.sinks import DatabaseSink, Leaderboard, TopicSink
from streakline.streaming.sql import STREAM_SESSION_STREAKS_SQL
from tests.brute_force import compute_streaks
from tests.support import (
    to_arrow_table,
    as_messages,
    assert_matches_sql,
    assert_same_rows,
    at,
    create_dataframe,
    collect_sorted_rows,
    trip,
)


@pytest.fixture
def streaks(spark):
    trips = [trip(at(hours=hour), pu) for hour in range(60) for pu in (1, None)]
    return materialize(
        create_dataframe(spark, compute_streaks(trips), STREAK_SCHEMA).coalesce(1)
    )


def test_published_messages_contain_exactly_the_streak_columns(spark, data_dir):
    published_df = stream_streaks_to_topic(spark, data_dir)
    assert_matches_sql(
        published_df.drop("message"), STREAM_SESSION_STREAKS_SQL, data_dir
    )
    for *values, message in collect_sorted_rows(published_df):
        values[2:4] = (
            timestamp.isoformat(" ", "milliseconds") for timestamp in values[2:4]
        )
        assert json.loads(message) == dict(zip(STREAK_COLUMNS, values))


def test_topic_sink_partitions_evenly_and_is_idempotent(topic, streaks, tmp_path):
    for _ in range(2):
        TopicSink(topic, min_writers=4).append(streaks, BatchId("job"))
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("topic/*/*.parquet")
    ]
    assert row_counts == [30] * 4


def test_database_sink_completes_partial_write_without_duplicates(
    spark, streaks, tmp_path
):
    sink = DatabaseSink({"path": f"{tmp_path}/table"}, source="parquet")
    for batch_df in (streaks.limit(0), streaks.limit(7), streaks, streaks):
        sink.append(batch_df, BatchId("job"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/table"), streaks)


def test_leaderboard_update_is_idempotent(spark, streaks, tmp_path):
    leaderboard = Leaderboard(spark, str(tmp_path))
    for _ in range(2):
        leaderboard.append(streaks, BatchId("job"))
    assert collect_sorted_rows(leaderboard.read()) == [
        (pu, 2, at(0), at(5), 5.0, 1, 60) for pu in (None, 1)
    ]


def test_database_lookup_uses_partitioned_jdbc_read():
    options = DatabaseSink({"url": "jdbc:made-up"}, readers=4).lookup_options(3, 200)
    assert (
        options.items()
        >= {"partitionColumn": "pu_location", "numPartitions": "4"}.items()
    )
    assert (options["lowerBound"], options["upperBound"]) == ("3", "201")


def test_console_sink_prints_all_streaks_without_truncation(spark, capsys):
    trips = [
        trip(at(hours=hour), None, distance=1 / 3, tip=0.0) for hour in range(1000)
    ]
    streaks_df = create_dataframe(spark, compute_streaks(trips), STREAK_SCHEMA)
    sink = ConsoleSink()
    sink.append(streaks_df.limit(0), BatchId("job", 0))
    sink.append(streaks_df.repartition(3), BatchId("job", 1))
    header, *lines = capsys.readouterr().out.splitlines()
    assert header.split(" | ") == ["op", *STREAK_COLUMNS]
    assert len(lines) == len(set(lines)) == 1000
    assert min(lines) == (
        "+I | NULL | 2 | 2022-08-10 12:00:00.000 | 2022-08-10 12:05:00.000 | 5.0 | 1 | 1"
        " | 0.3333333333333333 | 0.0 | 0.0"
    )


def test_parsed_console_output_matches_closed_streaks(spark, data_dir):
    printed_df = stream_streaks_to_console(spark, data_dir)
    assert_matches_sql(
        printed_df.drop("op", "printed_line"), STREAM_SESSION_STREAKS_SQL, data_dir
    )
    assert printed_df.where(
        "op != '+I' OR size(split(printed_line, '[|]')) != 11"
    ).isEmpty()


def test_probe_offsets_increase_even_after_empty_append(spark, topic):
    assert check_topic(topic) == (1, 0)
    topic.publish(spark.sql("SELECT '' AS payload WHERE false"), BatchId.unique())
    assert check_topic(topic) == (1, 1)
    probe = json.loads(topic.read().first().payload)
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}", probe["timestamp"])


def test_missing_topic_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        open_topic(spark, f"{tmp_path}/mistyped").stream()


@pytest.mark.parametrize("file_times", [(1, 2, 3), (1, 2e9, 2), (1, 1, 1)])
def test_archived_topic_is_batched_by_offset_regardless_of_mtime(
    spark, tmp_path, state_dir, file_times
):
    (tmp_path / "trip_messages.parquet").mkdir()
    for offset, mtime in enumerate(file_times):
        path = tmp_path / f"trip_messages.parquet/{offset}.parquet"
        pq.write_table(
            to_arrow_table(as_messages([trip(at(offset))], offset), MESSAGE_SCHEMA),
            path,
        )
        os.utime(path, (mtime, mtime))
    job = MetricsJob(
        replace(open_archived_topic(spark, str(tmp_path)), files_per_batch=1), state_dir
    )
    job.run()
    assert job.state_table.latest().number == 3
    assert job.read().first().accepted_count == 3


def test_kafka_options(spark):
    topic = open_topic(
        spark, "kafka://a:9092,b:9092/trips", 500, {"kafka.group.id": "streaks"}
    )
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "trips",
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "kafka.group.id": "streaks",
        "maxOffsetsPerTrigger": "500",
    }
    assert open_topic(spark, "kafka://a:9092,b:9092/trips").write_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "topic": "trips",
        "kafka.batch.size": "16384",
        "kafka.linger.ms": "5",
        "kafka.compression.type": "gzip",
    }
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic(spark, "kafka://a:9092")


@pytest.mark.parametrize(
    ("address", "expected"),
    [
        ("trips", [["0a0b"], ["0c0d"], ["0e"]]),
        ("trips?partitions=2", [["0a0c", "1b1d"], ["0e", ""]]),
    ],
)
def test_each_kafka_partition_is_written_in_order_by_one_task(
    spark, monkeypatch, address, expected
):
    sent_chunks = []

    def fake_send(_, df):
        partitions = (
            df.rdd.map(lambda row: f"{row.partition}{row.payload}").glom().collect()
        )
        sent_chunks.append([*map("".join, partitions)])
        return sum(map(len, partitions))

    monkeypatch.setattr(KafkaTopic, "_send", fake_send)
    monkeypatch.setattr("streakline.sources.topics._MESSAGES_PER_STRETCH", 2)
    messages_df = create_dataframe(
        spark, list(enumerate("abcde"))[::-1], "place bigint, payload string"
    )
    topic = open_topic(spark, f"kafka://a:9092/{address}")
    assert topic.publish(messages_df, BatchId.unique(), "place").messages == 5
    assert sent_chunks == expected


def test_only_order_dependent_jobs_reject_multiple_kafka_partitions(spark, monkeypatch):
    records_df = spark.range(2).selectExpr(
        "int(id) AS `partition`",
        "7L AS `offset`",
        "now() AS `timestamp`",
        "binary('{}') AS value",
    )
    topic = KafkaTopic(spark, "a:9092", "trips")
    messages_df = topic.as_messages(records_df)
    assert collect_sorted_rows(messages_df.select("msg_offset", "payload")) == [
        (7, "{}"),
        (2**48 + 7, "{}"),
    ]

    monkeypatch.setattr(topic, "stream", lambda: topic.as_messages(records_df.limit(1)))
    assert topic.backlogs().first().msg_offset == 7
    monkeypatch.setattr(topic, "stream", lambda: messages_df)
    with pytest.raises(Exception, match="single partition"):
        topic.backlogs().collect()
