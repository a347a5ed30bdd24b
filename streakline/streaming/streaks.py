"""The main streaming job: sessionize trips into streaks and emit each streak once it closes."""

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streakline.functions import clock
from streakline.functions.columns import bigint, sum_or_zero
from streakline.operators.messages import decode_trips
from streakline.operators.stragglers import merge_with_late_trips
from streakline.operators.streaks import (
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    spans_to_streaks,
    end_ms,
    merge_spans,
    to_trip_spans,
)
from streakline.schema import DEFAULT_DELAY, DEFAULT_GAP
from streakline.sources.topics import Topic
from streakline.storage.tables import BatchId
from streakline.streaming.ordered import MicroBatch, OrderedJob, JobState
from streakline.streaming.sinks import Sink
from streakline.streaming.source import log_job_start

log = logging.getLogger(__name__)

# Small batches are coalesced to a few write tasks to avoid producing many small files.
_STREAKS_PER_WRITER = 50_000


class StreakJob(OrderedJob):
    """Groups the topic's trips into streaks and writes each to ``sink`` when it closes.

    A trip more than ``delay`` behind the latest drop-off seen so far is dropped and counted. A
    streak closes once the watermark passes its end. The state is one row per open streak.
    """

    def __init__(
        self,
        topic: Topic,
        sink: Sink,
        state_dir: str,
        gap: timedelta = DEFAULT_GAP,
        delay: timedelta = DEFAULT_DELAY,
    ):
        super().__init__(topic, state_dir, SPAN_SCHEMA, delay, gap=gap)
        self.sink = sink
        self.gap = gap

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        log_job_start(self.topic, self.delay, self.gap)
        return super().start(every)

    def decode(self, messages: DataFrame) -> DataFrame:
        return to_trip_spans(decode_trips(messages), "msg_offset")

    def merge(self, open_streaks: DataFrame, batch: MicroBatch) -> DataFrame:
        """Merge the batch's arrivals with the open streaks and return all spans, open or closed."""
        on_time = batch.arrivals.where(~F.col("is_late")).select(*SPAN_COLUMNS)
        return merge_spans(on_time.unionByName(open_streaks), self.gap)

    def advance(self, state: JobState, batch: MicroBatch) -> JobState:
        streaks = batch.cache(self.merge(state.rows, batch).select(*SPAN_COLUMNS))
        is_closed = end_ms(self.gap) < bigint(batch.progress.watermark_ms)
        return self._emit(JobState(streaks, batch.progress), is_closed, batch.id)

    def open_streaks(self) -> DataFrame:
        """Return the open streaks with the ``watermark_time``. Safe to call while the job runs."""
        spans, progress = self.load()
        watermark_time = clock.from_epoch_ms(bigint(progress.watermark_ms))
        return spans_to_streaks(spans, self.gap, watermark_time.alias("watermark_time"))

    def close_all(self) -> None:
        """Flush all open streaks. Call only after the job has stopped and its input has ended."""
        state = self.load()
        if state.progress.open_trips:
            batch = self.state_table.latest().as_batch()
            self.save(self._emit(state, F.lit(True), batch), batch)

    def _emit(self, state: JobState, is_closed: Column, batch: BatchId) -> JobState:
        """Write the closed streaks to the sink and return the state without them."""
        spans, previous = state
        overflows = (
            F.col("passengers").isNotNull()
            & F.col("passengers").try_cast("int").isNull()
        )
        closed_streaks, overflow_count, closed_trips, total_trips = spans.select(
            F.count_if(is_closed),
            F.count_if(is_closed & overflows),
            sum_or_zero(F.when(is_closed, F.col("trip_rows"))),
            sum_or_zero("trip_rows"),
        ).first()
        if overflow_count:
            log.warning(
                "%d streaks have more passengers than 32 bits hold", overflow_count
            )
        if closed_streaks:
            streaks = spans_to_streaks(spans.where(is_closed), self.gap)
            self.sink.append(
                streaks.coalesce(closed_streaks // _STREAKS_PER_WRITER + 1), batch
            )
        progress = replace(
            previous,
            open_trips=total_trips - closed_trips,
            closed_trips=previous.closed_trips + closed_trips,
            closed_streaks=previous.closed_streaks + closed_streaks,
        )
        log.info(
            "up to offset %d: %d trips, %d dropped as late, %d streaks closed",
            progress.last_offset,
            progress.trips,
            progress.dropped_trips,
            progress.closed_streaks,
        )
        return JobState(spans.where(~is_closed), progress)


class LenientStreakJob(StreakJob):
    """A ``StreakJob`` that accepts a late trip as long as its streak is still open."""

    def merge(self, open_streaks: DataFrame, batch: MicroBatch) -> DataFrame:
        return merge_with_late_trips(open_streaks, batch.arrivals, self.gap, batch.keep)
