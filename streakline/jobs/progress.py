"""Log progress while records are being published."""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.functions.columns import bigint

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.1


class SendProgressLogger:
    """Log progress each time the number of records sent reaches a multiple of ``every``.

    The sending tasks count records in an accumulator dedicated to this run. Spark merges a task's
    count only after the task succeeds, so progress is never reported early.
    """

    def __init__(self, spark: SparkSession, total: int, every: int = 10_000):
        self.total = total
        self.seconds = 0.0
        self._spark, self._every = spark, every
        self._sent = spark.sparkContext.accumulator(0)
        self._next_due = every
        # Reports from one poll share an entry: (phase, first count, last count, elapsed seconds).
        self._shown: list[tuple[str, int, int, float]] = []

    def meter(self, messages: DataFrame) -> DataFrame:
        """Add a pass-through row counter. Only a flag per row is sent to Python, not the payload."""
        accumulator = self._sent

        def count_rows(flags: pa.Array) -> pa.Array:
            accumulator.add(len(flags))
            return flags

        return messages.where(
            F.arrow_udf(count_rows, "boolean").asNondeterministic()(F.lit(True))
        )

    @contextmanager
    def sending(self) -> Iterator[None]:
        """Time the enclosed block and log progress from a background thread while it runs."""
        start_time = time.perf_counter()
        stop_event = threading.Event()

        def poll_progress() -> None:
            while not stop_event.wait(_POLL_SECONDS):
                self._report_due(start_time)

        poll_thread = threading.Thread(target=poll_progress, daemon=True)
        poll_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            poll_thread.join()
        self._report_due(start_time)
        self._shown.append(
            ("complete", self._sent.value, self._sent.value, self.seconds)
        )

    def reports(self) -> DataFrame:
        """Return one row per progress report, including the completion report."""
        history = self._spark.createDataFrame(
            self._shown, "phase string, a long, b long, at double"
        )
        counts = F.explode(F.sequence("a", "b", bigint(self._every)))
        return history.withColumn("records_sent", counts).select(
            "phase",
            "records_sent",
            bigint(self.total).alias("total_records"),
            F.try_divide(100.0 * F.col("records_sent"), F.lit(self.total)).alias(
                "percent_done"
            ),
            F.col("at").alias("elapsed_seconds"),
        )

    def _report_due(self, start_time: float) -> None:
        thresholds = range(self._next_due, self._sent.value + 1, self._every)
        self.seconds = time.perf_counter() - start_time
        for sent_count in thresholds:
            log_args = (
                sent_count,
                self.total,
                100 * sent_count / self.total,
                self.seconds,
            )
            log.info("sent %d of %d records (%.1f%%) after %.2f s", *log_args)
        if thresholds:
            self._shown.append(("sending", thresholds[0], thresholds[-1], self.seconds))
            self._next_due = thresholds[-1] + self._every
