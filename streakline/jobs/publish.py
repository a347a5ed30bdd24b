"""Publish trip files to a topic as one JSON message per trip."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import bigint, is_true
from streakline.jobs.progress import SendProgressLogger
from streakline.operators.messages import decode_trips, encode_trip
from streakline.operators.ordering import number_rows, with_max_before
from streakline.schema import DEFAULT_DELAY, DROPOFF, TRIP_COLUMNS
from streakline.sources.topics import FolderTopic, DeliveryReport, Topic
from streakline.sources.trip_files import ParsedFiles, TripFiles, new_report_path
from streakline.storage.scratch import scratch_scope
from streakline.storage.tables import BatchId

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Metrics for one publish run, timed from the first send to the last acknowledgement."""

    records_sent: int
    seconds: float
    progress: SendProgressLogger | None = None

    @property
    def records_per_second(self) -> float | None:
        """The throughput, or None if the elapsed time is zero."""
        return self.records_sent / self.seconds if self.seconds > 0 else None

    def as_row(self, spark: SparkSession) -> DataFrame:
        """Return the record count, duration and throughput as a single-row DataFrame."""
        return spark.range(1, numPartitions=1).select(
            bigint(self.records_sent).alias("records_sent"),
            F.lit(self.seconds).alias("seconds"),
            F.lit(self.records_per_second).cast("double").alias("records_per_second"),
        )


def publish_files(
    files: TripFiles, topic: Topic, problems_path: str | None = None
) -> PublishReport:
    """Report refused files and rejected lines, then send all other trips from all tasks at once.

    The whole report is kept at ``problems_path``, or else inside a folder topic. For Kafka it is
    otherwise logged in full.
    """
    with scratch_scope(topic.spark) as materialize_temp:
        parsed = files.parse(materialize_temp)
        _report_problems(parsed, topic, problems_path)
        return publish_trips(parsed.trips(), topic, total=parsed.trip_count)


def publish_files_in_event_order(
    files: TripFiles,
    topic: Topic,
    problems_path: str | None = None,
    delay: timedelta = DEFAULT_DELAY,
) -> DataFrame:
    """Like ``publish_files``, but ordered by drop-off time, file and line so that no trip is late.

    Files are roughly in pickup order, which puts many trips behind a consumer's watermark. Returns
    each trip's ``send_position`` and whether it would have been ``late_in_file_order``.
    """
    with scratch_scope(topic.spark) as materialize_temp:
        parsed = files.parse(materialize_temp)
        _report_problems(parsed, topic, problems_path)
        sort_keys = [DROPOFF, "file_name", "line_no"]
        trips = number_rows(parsed.trips(), sort_keys, "send_position", start=0)
    publish_trips(trips, topic, position="send_position", total=parsed.trip_count)

    dropoff_time = F.col(DROPOFF).alias("dropoff_time")
    published = trips.select("send_position", "file_name", "line_no", dropoff_time)
    with_latest = with_max_before(
        published, "file_name", "line_no", "dropoff_time", name="latest"
    )
    is_late = is_true(
        clock.ms_between("dropoff_time", "latest") > clock.to_millis(delay)
    )
    return with_latest.select(*published.columns, is_late.alias("late_in_file_order"))


def publish_trips(
    trips: DataFrame,
    topic: Topic,
    position: str | None = None,
    total: int | None = None,
    batch: BatchId | None = None,
) -> PublishReport:
    """Publish rows with the seven trip columns, blocking until the topic has stored them all.

    The trips are counted first unless ``total`` is given. Writes to a folder topic are idempotent
    per ``batch``.
    """
    progress = SendProgressLogger(
        topic.spark, trips.count() if total is None else total
    )
    log.info("sending %d records to %s", progress.total, topic)
    messages = trips.withColumn("payload", encode_trip())
    with progress.sending():
        delivery_report = topic.publish(
            messages, batch or BatchId.unique(), position, progress.meter
        )
    report = PublishReport(delivery_report.messages, progress.seconds, progress)
    log.info(
        "sent %d records to %s in %.2f s (%.0f records/s)",
        report.records_sent,
        topic,
        report.seconds,
        report.records_per_second or 0,
    )
    return report


def read_published_trips(topic: Topic) -> DataFrame:
    """Decode all trips on the topic as a consumer would, and return the seven trip columns."""
    return decode_trips(topic.read()).select(*TRIP_COLUMNS)


def check_topic(topic: Topic) -> DeliveryReport:
    """Send a probe message to verify that the topic is writable. Streak jobs ignore the probe."""
    probe = F.struct(
        F.lit("connection").alias("test"),
        F.lit("ok").alias("status"),
        clock.to_iso_text(F.localtimestamp()).alias("timestamp"),
    )
    message = topic.spark.range(1, numPartitions=1).select(
        F.to_json(probe).alias("payload")
    )
    return topic.publish(message, BatchId.unique())


def _report_problems(parsed: ParsedFiles, topic: Topic, path: str | None) -> None:
    default_path = (
        new_report_path(topic.path) if isinstance(topic, FolderTopic) else None
    )
    parsed.report_problems(path or default_path)
