"""Watch the depots' landing directory and publish each new trip file to the topic once."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.jobs.publish import publish_trips
from streakline.sources.tables import stream_file_listing
from streakline.sources.text_files import extract_file_name, extract_logical_file_path
from streakline.sources.topics import Topic
from streakline.sources.trip_files import ParsedFiles, TripFiles, new_report_path
from streakline.storage.folders import literal_pattern
from streakline.storage.scratch import scratch_scope
from streakline.storage.tables import AppendTable, BatchId
from streakline.streaming.job import StreamJob

log = logging.getLogger(__name__)

_FILE_STATUS_SCHEMA = (
    "file_name string, status string, trips_sent bigint, rejected_lines bigint"
)


class WatchJob(StreamJob):
    """Publishes new files found anywhere under ``folder``. Files must be complete when they appear.

    Files are deduplicated by name, regardless of date, so a redelivered file is not republished.
    The ``handled`` table records each file's ``status``, ``trips_sent`` and ``rejected_lines``.
    It is written last, so after an earlier failure the batch is reprocessed, and a folder topic
    skips what has already been published.
    """

    def __init__(
        self, folder: str, topic: Topic, state_dir: str, files_per_batch: int = 10_000
    ):
        super().__init__(topic.spark, state_dir)
        self.folder = folder
        self.topic = topic
        self.files_per_batch = files_per_batch
        self.handled = AppendTable(
            self.spark, f"{state_dir}/handled", _FILE_STATUS_SCHEMA
        )

    def stream(self) -> DataFrame:
        return stream_file_listing(self.spark, self.folder, self.files_per_batch)

    def process(self, df: DataFrame, batch: BatchId) -> None:
        by_name = df.groupBy(extract_file_name(F.col("path")).alias("file_name"))
        unique_files = by_name.agg(
            F.min(extract_logical_file_path(F.col("path"))).alias("path")
        )
        with scratch_scope(self.spark) as materialize:
            new_files = materialize(
                unique_files.join(self.handled.read(), "file_name", "anti")
            )
            paths = [literal_pattern(row.path) for row in new_files.collect()]
            log.info("found %d files with new names in %s", len(paths), self.folder)
            if paths:
                parsed = TripFiles.open(self.spark, paths, materialize).parse(
                    materialize
                )
                parsed.report_problems(new_report_path(self.state_dir))
                publish_trips(
                    parsed.trips(), self.topic, total=parsed.trip_count, batch=batch
                )
                self.handled.append(_build_file_statuses(new_files, parsed), batch)


def _build_file_statuses(files: DataFrame, parsed: ParsedFiles) -> DataFrame:
    counts = parsed.records.groupBy("file_name").agg(
        F.count_if(F.isnull("defect")).alias("trips_sent"),
        F.count("defect").alias("rejected_lines"),
    )
    status = F.when(F.col("is_accepted"), "published").otherwise("refused")
    return (
        files.join(parsed.headers, "file_name", "left")
        .join(counts, "file_name", "left")
        .select("file_name", status.alias("status"), "trips_sent", "rejected_lines")
        .fillna(0)
    )
