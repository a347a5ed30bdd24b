"""Merge trips that arrive behind the watermark into streaks that are still open.

The semantics are defined per message: a trip merges with any open streaks that its session window
overlaps or touches. Otherwise it starts a new streak, or is dropped if its window has expired. Two
properties allow a set-based implementation, which avoids replaying a hot key's trips in one task.

*Live* trips, whose window ends at or after the watermark, are always admitted, and they alone
determine where streaks end. They belong to the same streak if and only if their windows overlap or
touch after each is clipped to start no earlier than its own watermark.

*Stale* trips, whose window ends before the watermark, can only join the streak that is open at
their watermark. Those at or after the streak's start are always admitted. Only those that would
move the start earlier depend on each other, so only they are replayed in arrival order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import bigint, is_true
from streakline.operators.frames import join_null_safe
from streakline.operators.kernels import admit_late_trips
from streakline.operators.streaks import (
    NO_TOTALS,
    SPAN_COLUMNS,
    TRIP_TOTALS,
    sessionize_slots,
    end_ms,
    aggregate_spans,
    gap_millis,
    merge_spans,
)
from streakline.schema import PAIR_KEYS
from streakline.storage.scratch import Materializer

_STREAK_KEYS = (*PAIR_KEYS, "until_ms")
_MIN_OFFSET_SENTINEL = -(2**63)


def merge_with_late_trips(
    open_streaks: DataFrame,
    incoming_spans: DataFrame,
    gap: timedelta,
    materialize: Materializer,
) -> DataFrame:
    """Merge ``incoming_spans`` into ``open_streaks`` and return the resulting streak spans.

    ``incoming_spans`` are trip spans with ``msg_offset`` and ``watermark_ms``. The result depends
    on intermediate tables stored by ``materialize``.
    """
    incoming_spans = materialize(
        incoming_spans.select(*SPAN_COLUMNS, "msg_offset", "watermark_ms")
    )
    state_spans = open_streaks.withColumn("msg_offset", bigint(_MIN_OFFSET_SENTINEL))
    trips = incoming_spans.unionByName(
        state_spans, allowMissingColumns=True
    ).withColumns(
        {
            "opens_ms": F.greatest("first_ms", "watermark_ms"),
            "is_live": ~is_true(end_ms(gap) < F.col("watermark_ms")),
        }
    )
    streaks = materialize(_merge_live_spans(trips.where("is_live"), gap))
    matched_trips = materialize(_with_open_streak(trips, streaks, gap))

    stale_trips = matched_trips.where(~F.col("is_live"))
    admitted_offsets = _find_admitted_offsets(matched_trips, gap)
    columns = [*SPAN_COLUMNS, "until_ms"]
    admitted_spans = (
        streaks.withColumn("first_ms", F.col("start_ms"))
        .select(columns)
        .unionByName(
            stale_trips.where(F.col("first_ms") >= F.col("start_ms")).select(columns)
        )
        .unionByName(
            stale_trips.join(admitted_offsets, "msg_offset", "semi").select(columns)
        )
    )
    return aggregate_spans(admitted_spans, _STREAK_KEYS)


def _merge_live_spans(live_spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge watermark-clipped windows into streaks that are open from ``first_ms`` to ``until_ms``.

    ``start_ms`` is the streak's first drop-off time, which may precede ``first_ms``.

    A clipped window may be shorter than the gap, so each is pre-aggregated in a slot no wider than
    itself. Slot widths are powers of two, so there are few enough for pre-aggregation to help.
    """
    window_length_ms = (
        F.least(end_ms(gap) - F.col("opens_ms"), F.lit(gap_millis(gap))) + 1
    )
    clipped_spans = live_spans.withColumns(
        {
            "start_ms": F.col("first_ms"),
            "first_ms": F.col("opens_ms"),
            "width": F.pow(2, F.floor(F.log2(window_length_ms))).cast("bigint"),
        }
    )
    totals = {**TRIP_TOTALS, "start_ms": F.min}
    slot = clock.period_start("first_ms", F.col("width")).alias("slot")
    slots = aggregate_spans(clipped_spans, [*PAIR_KEYS, "width", slot], totals)
    return sessionize_slots(slots, gap, totals=totals).withColumn(
        "until_ms", end_ms(gap)
    )


def _with_open_streak(
    trips: DataFrame, streaks: DataFrame, gap: timedelta
) -> DataFrame:
    """Join each trip to the streak open at its ``opens_ms``, adding ``until_ms`` and ``start_ms``.

    Live trips are kept only within one gap of the streak's start, because only these can have set
    a start time that a stale trip could extend.
    """
    gap_ms = gap_millis(gap)
    slot_indices = F.sequence(
        clock.period_index("first_ms", gap_ms), clock.period_index(end_ms(gap), gap_ms)
    )
    streak_slots = streaks.select(
        *_STREAK_KEYS,
        "start_ms",
        F.col("first_ms").alias("from_ms"),
        F.explode(slot_indices).alias("slot")
    )
    trips_with_slot = trips.withColumn("slot", clock.period_index("opens_ms", gap_ms))
    return (
        join_null_safe(trips_with_slot, streak_slots, ["slot", *PAIR_KEYS])
        .where(F.col("opens_ms").between(F.col("from_ms"), F.col("until_ms")))
        .where(~F.col("is_live") | (F.col("first_ms") <= end_ms(gap, "start_ms")))
        .select(*SPAN_COLUMNS, "msg_offset", "is_live", "until_ms", "start_ms")
    )


def _find_admitted_offsets(matched_trips: DataFrame, gap: timedelta) -> DataFrame:
    """Return the ``msg_offset`` of each admitted stale trip that precedes its streak's start."""
    is_live = F.col("is_live")
    is_before_start = F.col("first_ms") < F.col("start_ms")
    # Regardless of arrival order, a trip must connect to the start via trips at most one gap apart.
    preceding_sessions = merge_spans(
        matched_trips.where(is_before_start),
        gap,
        [*_STREAK_KEYS, "start_ms"],
        NO_TOTALS,
    )
    lower_bounds = preceding_sessions.where(end_ms(gap) >= F.col("start_ms")).select(
        *_STREAK_KEYS, F.col("first_ms").alias("reach_ms")
    )
    is_first = (
        F.row_number().over(Window.partitionBy(*_STREAK_KEYS).orderBy("msg_offset"))
        == 1
    )
    candidates = (
        join_null_safe(
            matched_trips.where(is_live | is_before_start), lower_bounds, _STREAK_KEYS
        )
        .where(F.col("first_ms") >= F.col("reach_ms"))
        .groupBy(
            *_STREAK_KEYS, "first_ms", is_live, F.when(~is_live, F.col("msg_offset"))
        )
        .agg(F.min("msg_offset").alias("msg_offset"))
        .select(
            "msg_offset",
            "first_ms",
            is_live.alias("is_opener"),
            is_first.alias("is_first"),
        )
    )
    gap_ms = gap_millis(gap)
    return candidates.mapInArrow(
        lambda batches: admit_late_trips(batches, gap_ms), "msg_offset bigint"
    )
