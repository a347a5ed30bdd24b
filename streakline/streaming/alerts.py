"""Alerts for long-running streaks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import bigint, is_true, sum_or_zero
from streakline.operators.frames import join_null_safe
from streakline.operators.messages import decode_trips
from streakline.operators.streaks import (
    NO_TOTALS,
    ROW_TOTAL,
    SPAN_BOUNDS_SCHEMA,
    end_ms,
    aggregate_spans,
    gap_millis,
    label_slots,
    slot_column,
)
from streakline.operators.trips import pair_columns
from streakline.schema import (
    DEFAULT_DELAY,
    DEFAULT_GAP,
    DROPOFF,
    EVENT_COLUMNS,
    PAIR_KEYS,
)
from streakline.sources.topics import Topic
from streakline.streaming.ordered import MicroBatch, OrderedJob, JobState
from streakline.streaming.sinks import Sink

DEFAULT_ALERT_AFTER = timedelta(minutes=15)
ALERT_SCHEMA = (
    "pu_location int, do_location int, session_start timestamp_ntz, alert_time timestamp_ntz,"
    " trips_so_far bigint"
)

_STREAK_KEYS = (*PAIR_KEYS, "streak_first_ms")
_STATE_SCHEMA = f"{SPAN_BOUNDS_SCHEMA}, trip_rows bigint, streak_first_ms bigint"


class AlertJob(OrderedJob):
    """Emits one alert per streak, at the first drop-off where its duration is at least ``after``.

    An alert is written as soon as the watermark passes that drop-off, since an earlier one could
    still arrive until then. The state holds partial aggregates for each open streak: one span for
    everything behind the watermark, and one for each remaining drop-off time.
    """

    def __init__(
        self,
        topic: Topic,
        sink: Sink,
        state_dir: str,
        gap: timedelta = DEFAULT_GAP,
        delay: timedelta = DEFAULT_DELAY,
        after: timedelta = DEFAULT_ALERT_AFTER,
    ):
        super().__init__(topic, state_dir, _STATE_SCHEMA, delay, gap=gap, after=after)
        self.sink = sink
        self.gap = gap
        self._due_ms = F.col("streak_first_ms") + clock.to_millis(after)

    def decode(self, messages: DataFrame) -> DataFrame:
        trips = decode_trips(messages, EVENT_COLUMNS).where(F.isnotnull(DROPOFF))
        return trips.select(
            "msg_offset", *pair_columns(), clock.epoch_ms(DROPOFF).alias("last_ms")
        )

    def advance(self, state: JobState, batch: MicroBatch) -> JobState:
        prev_watermark_ms = state.progress.watermark_ms
        watermark_ms = batch.progress.watermark_ms
        dropoffs = (
            batch.arrivals.where(~F.col("is_late"))
            .groupBy(*PAIR_KEYS, F.col("last_ms").alias("first_ms"), "last_ms")
            .agg(F.count("*").alias("trip_rows"))
        )
        combined = batch.cache(dropoffs).unionByName(state.rows.drop("streak_first_ms"))
        spans = batch.cache(
            self._fold_by_streak(combined, prev_watermark_ms, watermark_ms)
        )

        # The watermark passes each timestamp in exactly one batch, so alerts are never duplicated.
        self.sink.append(self._alerts(spans, prev_watermark_ms, watermark_ms), batch.id)

        last_ms = F.col("last_ms")
        pending_ms = F.when(last_ms >= bigint(watermark_ms), last_ms).alias("unsettled")
        open_spans = aggregate_spans(
            spans.where("is_open"), [*_STREAK_KEYS, pending_ms], ROW_TOTAL
        )
        return JobState(open_spans.drop("unsettled"), batch.progress)

    def pending_alerts(self) -> DataFrame:
        """Return alerts that are due but not yet emitted because the watermark has not passed them."""
        spans, progress = self.load()
        return self._alerts(spans, from_ms=progress.watermark_ms)

    def _fold_by_streak(
        self, spans: DataFrame, prev_watermark_ms: int | None, watermark_ms: int | None
    ) -> DataFrame:
        """Compact the spans of open or due streaks, labelled with streak keys and ``is_open``.

        Individual drop-offs are needed only ahead of the watermark and within one gap after the due
        time. The rest are aggregated, which bounds the number of spans for a streak of any size.
        Spans before ``prev_watermark_ms`` stay separate to detect alerts that were already emitted.
        """
        watermark = bigint(watermark_ms)
        last_ms = F.col("last_ms")
        slotted = spans.select("*", slot_column(self.gap))
        labels = (
            label_slots(
                aggregate_spans(slotted, [*PAIR_KEYS, "slot"], NO_TOTALS), self.gap
            )
            .withColumn("is_open", end_ms(self.gap, "streak_last_ms") >= watermark)
            .where(F.col("is_open") | (F.col("streak_last_ms") >= self._due_ms))
            .select("slot", *_STREAK_KEYS, "is_open")
        )
        time_bucket = F.when(last_ms >= watermark, last_ms).when(
            last_ms >= self._due_ms,
            F.least(last_ms, self._due_ms + gap_millis(self.gap)),
        )
        is_finalized = last_ms < bigint(prev_watermark_ms)
        group_keys = [
            *_STREAK_KEYS,
            "is_open",
            is_finalized.alias("is_settled"),
            time_bucket.alias("apart"),
        ]
        return aggregate_spans(
            join_null_safe(slotted, labels, ["slot", *PAIR_KEYS]), group_keys, ROW_TOTAL
        )

    def _alerts(
        self, spans: DataFrame, from_ms: int | None, before_ms: int | None = None
    ) -> DataFrame:
        """Return alerts with a time in ``[from_ms, before_ms)``; None means unbounded."""
        is_due = F.col("last_ms") >= self._due_ms
        due_dropoff_ms = F.when(is_due, F.col("last_ms"))
        alerts = spans.groupBy(*_STREAK_KEYS).agg(
            F.min(due_dropoff_ms).alias("alert_ms"),
            F.min_by("trip_rows", due_dropoff_ms).alias("trips_at_alert"),
            sum_or_zero(F.when(~is_due, F.col("trip_rows"))).alias("trips_before"),
        )
        alert_ms = F.col("alert_ms")
        is_out_of_range = is_true(
            (alert_ms < bigint(from_ms)) | (alert_ms >= bigint(before_ms))
        )
        return alerts.where(alert_ms.isNotNull() & ~is_out_of_range).select(
            *PAIR_KEYS,
            clock.from_epoch_ms("streak_first_ms").alias("session_start"),
            clock.from_epoch_ms(alert_ms).alias("alert_time"),
            (F.col("trips_before") + F.col("trips_at_alert")).alias("trips_so_far"),
        )
