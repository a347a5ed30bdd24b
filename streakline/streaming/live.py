"""The streak job for multi-partition topics, using Spark's built-in session windows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.operators.lateness import delay_millis
from streakline.operators.messages import decode_trips
from streakline.operators.streaks import (
    spans_to_streaks,
    aggregate_spans,
    gap_millis,
    to_trip_spans,
)
from streakline.schema import DEFAULT_DELAY, DEFAULT_GAP, PAIR_KEYS
from streakline.sources.topics import Topic
from streakline.storage.tables import BatchId
from streakline.streaming.job import StatefulJob
from streakline.streaming.sinks import Sink
from streakline.streaming.source import log_job_start

# Spark's watermark starts in 1970 and drops anything earlier, so event time is shifted forward by
# exactly 2,000 years. The watermark in progress reports includes this shift.
_EVENT_TIME_SHIFT_MS = 730_485 * clock.DAY_MS


def sessionize_stream(trips: DataFrame, gap: timedelta, delay: timedelta) -> DataFrame:
    """Sessionize a trip stream into streaks, emitting each when the watermark reaches its end.

    The bounds come from ``min`` and ``max``, and the window column is never exposed: Spark pushes
    predicates on it below the session merge, which produces spurious streaks.
    """
    # Watermarks require TIMESTAMP_LTZ; building it from epoch millis ignores the session time zone.
    event_time = F.timestamp_millis(F.col("first_ms") + _EVENT_TIME_SHIFT_MS)
    spans = to_trip_spans(trips, event_time.alias("event_time"))
    watermarked = spans.withWatermark(
        "event_time", f"{delay_millis(delay)} milliseconds"
    )
    session = F.session_window("event_time", f"{gap_millis(gap)} milliseconds")
    return spans_to_streaks(aggregate_spans(watermarked, [*PAIR_KEYS, session]), gap)


class LiveStreakJob(StatefulJob):
    """Emits streaks from a topic with no global message ordering.

    The watermark advances per micro-batch instead of per message. This drops fewer trips than
    ``StreakJob``, but which trips are dropped depends on the batch boundaries.
    """

    def __init__(
        self,
        topic: Topic,
        sink: Sink,
        state_dir: str,
        gap: timedelta = DEFAULT_GAP,
        delay: timedelta = DEFAULT_DELAY,
    ):
        super().__init__(topic.spark, state_dir)
        self.topic = topic
        self.sink = sink
        self.gap = gap
        self.delay = delay

    def stream(self) -> DataFrame:
        log_job_start(self.topic, self.delay, self.gap)
        return sessionize_stream(
            decode_trips(self.topic.stream()), self.gap, self.delay
        )

    def process(self, df: DataFrame, batch: BatchId) -> None:
        self.sink.append(df, batch)
