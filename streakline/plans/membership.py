"""Trip-level streak membership, for drilling down from a streak to its trips."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import cumulative_frame
from streakline.operators.frames import join_null_safe
from streakline.operators.streaks import (
    ROW_TOTAL,
    end_ms,
    aggregate_by_slot,
    label_slots,
    slot_column,
    to_trip_spans,
)
from streakline.schema import DEFAULT_GAP, PAIR_KEYS, PICKUP
from streakline.storage.scratch import materialize

_SLOT_KEYS = ("slot", *PAIR_KEYS)
_STREAK_LABEL_COLUMNS = ("streak_no", "streak_first_ms", "streak_last_ms")


def label_trips(
    trips: DataFrame, gap: timedelta = DEFAULT_GAP, crowded_above: int = 50_000
) -> DataFrame:
    """Label each trip that has a drop-off time with its streak and its position in that streak.

    Trips with equal drop-off times share a position. Trips are sorted within each slot, except in
    skewed slots with more than ``crowded_above`` trips. For those, only the distinct drop-off times
    are sorted and the labels are joined back, so even heavy duplication cannot overload one task.
    """
    spans = to_trip_spans(trips, slot_column(gap), PICKUP)
    headers = materialize(_build_slot_headers(spans, gap))
    skewed_headers = headers.where(F.col("slot_rows") > crowded_above)
    if skewed_headers.isEmpty():
        return _select_output_columns(_label_spans_by_slot(spans, headers), gap)

    skewed_headers = materialize(skewed_headers)
    labelled_regular = _label_spans_by_slot(
        join_null_safe(spans, skewed_headers, _SLOT_KEYS, "left_anti"), headers
    )
    skewed_spans = join_null_safe(spans, skewed_headers, _SLOT_KEYS, "left_semi")
    dropoff_keys = [*_SLOT_KEYS, "first_ms", "last_ms"]
    dropoff_counts = skewed_spans.groupBy(dropoff_keys).agg(
        F.count("*").alias("trip_rows")
    )
    labelled_skewed = join_null_safe(
        skewed_spans,
        materialize(_label_spans_by_slot(dropoff_counts, skewed_headers)),
        dropoff_keys,
    )
    return _select_output_columns(labelled_regular, gap).unionByName(
        _select_output_columns(labelled_skewed, gap)
    )


def _build_slot_headers(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Build a header row per slot: streak labels and a span summarizing the streak's prior trips."""
    streak_window = cumulative_frame(
        Window.partitionBy("streak_no", *PAIR_KEYS).orderBy("first_ms")
    )
    continues_streak = F.col("first_ms") > F.col("streak_first_ms")
    return label_slots(aggregate_by_slot(spans, gap, totals=ROW_TOTAL), gap).select(
        *_SLOT_KEYS,
        *_STREAK_LABEL_COLUMNS,
        F.col("trip_rows").alias("slot_rows"),
        (F.col("slot") - 1).alias("first_ms"),
        F.when(continues_streak, F.col("previous_ms")).alias("last_ms"),
        (F.sum("trip_rows").over(streak_window) - F.col("trip_rows")).alias(
            "trip_rows"
        ),
    )


def _label_spans_by_slot(spans: DataFrame, headers: DataFrame) -> DataFrame:
    """Add each span's streak labels, position and time since the previous drop-off.

    A slot's header sorts before its spans, so one window propagates its values to all of them.
    """
    slot_window = Window.partitionBy(*_SLOT_KEYS).orderBy("first_ms")
    preceding_window = slot_window.rangeBetween(Window.unboundedPreceding, -1)
    labelled = spans.unionByName(headers, allowMissingColumns=True).select(
        *spans.columns,
        *(
            F.max(name).over(preceding_window).alias(name)
            for name in _STREAK_LABEL_COLUMNS
        ),
        (F.sum("trip_rows").over(preceding_window) + 1).alias("position_in_streak"),
        (F.col("first_ms") - F.max("last_ms").over(preceding_window)).alias(
            "ms_since_previous"
        ),
    )
    return labelled.where(F.col("first_ms") >= F.col("slot"))


def _select_output_columns(labelled: DataFrame, gap: timedelta) -> DataFrame:
    return labelled.select(
        *PAIR_KEYS,
        clock.truncate_to_ms(PICKUP).alias("pickup_time"),
        clock.from_epoch_ms("first_ms").alias("dropoff_time"),
        clock.from_epoch_ms("streak_first_ms").alias("session_start"),
        clock.from_epoch_ms(end_ms(gap, "streak_last_ms")).alias("session_end"),
        "streak_no",
        "position_in_streak",
        "ms_since_previous",
    )
