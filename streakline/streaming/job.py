"""Base classes for streaming jobs: query lifecycle, progress logging, and micro-batch IDs."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streakline.functions import clock
from streakline.operators.frames import cache_scope
from streakline.storage.tables import BatchId

log = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 60
_POLL_INTERVAL_SECONDS = 0.05

_STATE_STORE_DEFAULTS = {
    # RocksDB keeps state off-heap and uploads only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions locally so that a hot pair shuffles sessions instead of individual trips.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class StreamJob(ABC):
    """Base class for a streaming query with a ``foreachBatch`` handler.

    Checkpoints and job state are stored under ``state_dir``, which must be on shared storage.
    A job restarted with the same directory resumes where the previous run stopped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def process(self, df: DataFrame, batch: BatchId) -> None:
        """Process one micro-batch. The same batch is replayed after a failure."""

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Start in the background with trigger interval ``every``, or ``availableNow`` if None."""
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        if every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{clock.to_millis(every)} milliseconds"
        ).start()

    def run(self, every: timedelta | None = None) -> None:
        """Process all available input and return, or run until stopped if ``every`` is set."""
        query = self.start(every)
        try:
            while query.isActive:
                _await_termination(query, _REPORT_INTERVAL_SECONDS)
                _log_progress(query)
            query.awaitTermination()
        finally:
            query.stop()

    def _on_batch(self, df: DataFrame, batch_number: int) -> None:
        # The query ID is tied to the checkpoint. A new checkpoint restarts batch numbers at 0
        # under a new ID, so sinks do not mistake its batches for replays.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.process(df, BatchId(query_id, batch_number))


class StatefulJob(StreamJob):
    """A job whose stream ends in one of Spark's built-in stateful operators."""

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        settings = {
            name: self.spark.conf.get(name, None) or default
            for name, default in _STATE_STORE_DEFAULTS.items()
        }
        with with_settings(self.spark, settings):
            return super().start(every)

    def _on_batch(self, df: DataFrame, batch_number: int) -> None:
        # Consuming the batch commits its state, so materialize it once even if the sink will skip it.
        with cache_scope() as cache:
            if cache(df).count() or self.output_mode == "complete":
                super()._on_batch(df, batch_number)


def count_dropped_by_watermark(query: StreamingQuery) -> int:
    """Count the late rows dropped by built-in stateful operators in the query's recent batches."""
    operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    return sum(op.numRowsDroppedByWatermark for op in operators)


def _await_termination(query: StreamingQuery, timeout_seconds: float) -> None:
    """Poll for termination in Python, since Ctrl-C cannot cleanly interrupt a blocking JVM call."""
    deadline = time.monotonic() + timeout_seconds
    while query.isActive and time.monotonic() < deadline:
        time.sleep(_POLL_INTERVAL_SECONDS)


def _log_progress(query: StreamingQuery) -> None:
    if not log.isEnabledFor(logging.INFO) or (progress := query.lastProgress) is None:
        return
    rate = progress.processedRowsPerSecond
    log.info(
        "batch %d read %d rows (%.0f rows/s)",
        progress.batchId,
        progress.numInputRows,
        rate,
    )
    if dropped := count_dropped_by_watermark(query):
        log.info("recent batches dropped %d rows behind the watermark", dropped)


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings while a stream is planned or copies them at startup."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
