"""Sessionize trips into streaks using an inactivity gap.

The operators work on *spans*: rows with a key, ``first_ms``, ``last_ms`` and mergeable totals. A
trip is a zero-length span and a stored streak is a longer one, so the same code builds, extends
and merges streaks in both batch and streaming jobs.

Spans are merged in two steps. First, time is bucketed into *slots* one gap wide. Spans that start
in the same slot always belong to the same streak, so they are pre-aggregated into one row, mostly
map-side. Then only those rows are sorted per key. With a 5-minute gap, the sort sees at most 288
rows per key per day, even under heavy skew such as one zone pair having a third of all trips;
``session_window`` would shuffle all of that pair's trips to one task.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import (
    ColumnOrName,
    full_partition_frame,
    bigint,
    preceding_frame,
    cumulative_frame,
)
from streakline.functions.values import finite
from streakline.operators.frames import join_null_safe
from streakline.operators.trips import pair_columns
from streakline.schema import (
    DEFAULT_GAP,
    DROPOFF,
    DURATION,
    PAIR_KEYS,
    PICKUP,
    STREAK_COLUMNS,
    to_ddl,
)

# Maps each of a span's total columns to the aggregate function that merges it.
Totals = Mapping[str, Callable[[str], Column]]

_TOTAL_FIELDS = {
    "trip_rows": "bigint",
    "trip_count": "bigint",
    "passengers": "bigint",
    "total_distance": "double",
    "total_tips": "double",
    "tip_count": "bigint",
}
TRIP_TOTALS: Totals = dict.fromkeys(_TOTAL_FIELDS, F.sum)
ROW_TOTAL: Totals = {"trip_rows": F.sum}
NO_TOTALS: Totals = {}

SPAN_COLUMNS = (*PAIR_KEYS, "first_ms", "last_ms", *TRIP_TOTALS)
SPAN_BOUNDS_SCHEMA = "pu_location int, do_location int, first_ms bigint, last_ms bigint"
SPAN_SCHEMA = f"{SPAN_BOUNDS_SCHEMA}, {to_ddl(_TOTAL_FIELDS)}"


def find_streaks(trips: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Return one row per streak: a zone pair's consecutive drop-offs at most ``gap`` apart.

    A streak starts at its first drop-off and ends one gap after its last. Trips without a drop-off
    time are excluded, a null zone is a valid key, and ``trip_count`` counts non-null pickup times.
    """
    return spans_to_streaks(merge_spans(to_trip_spans(trips), gap), gap)


def gap_millis(gap: timedelta) -> int:
    """Convert the gap to milliseconds, raising ``ValueError`` if it is less than 1 ms."""
    if gap < clock.MILLISECOND:
        raise ValueError(f"the gap must be at least one millisecond, not {gap}")
    return clock.to_millis(gap)


def end_ms(gap: timedelta, last_ms_col: str = "last_ms") -> Column:
    """Return a span's session end in epoch milliseconds: its last event time plus the gap."""
    return F.col(last_ms_col) + gap_millis(gap)


def lasts_longer_than(threshold: timedelta) -> Column:
    """Check whether a streak's duration column is strictly greater than ``threshold``."""
    return F.col(DURATION) > clock.to_millis(threshold) / clock.MINUTE_MS


def to_trip_spans(
    trips: DataFrame, *extra_cols: ColumnOrName, time: str = DROPOFF
) -> DataFrame:
    """Convert each trip with a non-null event ``time`` to a span, appending ``extra_cols``."""
    timestamped_trips = trips.where(F.col(time).isNotNull()).withColumn(
        "first_ms", clock.epoch_ms(time)
    )
    tip = finite("tip_amount")
    return timestamped_trips.select(
        *pair_columns(),
        "first_ms",
        F.col("first_ms").alias("last_ms"),
        bigint(1).alias("trip_rows"),
        F.col(PICKUP).isNotNull().cast("bigint").alias("trip_count"),
        F.col("passenger_count").cast("bigint").alias("passengers"),
        finite("trip_distance").alias("total_distance"),
        tip.alias("total_tips"),
        tip.isNotNull().cast("bigint").alias("tip_count"),
        *extra_cols,
    )


def aggregate_spans(
    spans: DataFrame, group_cols: Sequence[ColumnOrName], totals: Totals = TRIP_TOTALS
) -> DataFrame:
    """Aggregate each group's spans into a single span that covers them all."""
    return spans.groupBy(*group_cols).agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        *(agg_func(name).alias(name) for name, agg_func in totals.items()),
    )


def count_trips(spans: DataFrame) -> int:
    """Return the total number of trips in the spans."""
    return spans.select(F.sum("trip_rows")).first()[0] or 0


def slot_column(gap: timedelta) -> Column:
    """Return the ``slot`` column: ``first_ms`` rounded down to a gap-wide time bucket."""
    return clock.period_start("first_ms", gap_millis(gap)).alias("slot")


def aggregate_by_slot(
    spans: DataFrame,
    gap: timedelta,
    keys: Sequence[str] = PAIR_KEYS,
    totals: Totals = TRIP_TOTALS,
) -> DataFrame:
    """Pre-aggregate spans into one span per key and slot."""
    return aggregate_spans(spans, [*keys, slot_column(gap)], totals)


def number_streaks(
    slots: DataFrame, gap: timedelta, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Add ``streak_no``, numbering each key's streaks from 1 in time order.

    Also adds ``previous_ms``, the latest time in the key's earlier spans. A span exactly one gap
    after it still continues the streak. Pre-aggregate the input, as each key is sorted in one task.
    """
    key_window = Window.partitionBy(*keys).orderBy("first_ms")
    previous_ms = F.max("last_ms").over(preceding_frame(key_window))
    new_streak_flag = F.when(
        F.col("first_ms") <= end_ms(gap, "previous_ms"), 0
    ).otherwise(1)
    streak_no = F.sum(new_streak_flag).over(cumulative_frame(key_window))
    return slots.withColumn("previous_ms", previous_ms).withColumn(
        "streak_no", streak_no
    )


def sessionize_slots(
    slots: DataFrame,
    gap: timedelta,
    keys: Sequence[str] = PAIR_KEYS,
    totals: Totals = TRIP_TOTALS,
) -> DataFrame:
    """Merge pre-aggregated slots into one span per streak, with its ``streak_no``."""
    return aggregate_spans(
        number_streaks(slots, gap, keys), [*keys, "streak_no"], totals
    )


def merge_spans(
    spans: DataFrame,
    gap: timedelta,
    keys: Sequence[str] = PAIR_KEYS,
    totals: Totals = TRIP_TOTALS,
) -> DataFrame:
    """Merge spans into one per streak. The result stays partitioned by ``keys`` downstream."""
    return sessionize_slots(
        aggregate_by_slot(spans, gap, keys, totals), gap, keys, totals
    )


def label_slots(slots: DataFrame, gap: timedelta) -> DataFrame:
    """Label each slot with its ``streak_no``, ``streak_first_ms`` and ``streak_last_ms``."""
    streak_window = full_partition_frame(
        Window.partitionBy("streak_no", *PAIR_KEYS).orderBy("first_ms")
    )
    return number_streaks(slots, gap).select(
        "*",
        F.min("first_ms").over(streak_window).alias("streak_first_ms"),
        F.max("last_ms").over(streak_window).alias("streak_last_ms"),
    )


def merge_spans_with_distinct_count(
    spans: DataFrame,
    gap: timedelta,
    keys: Sequence[str],
    members: Sequence[str],
    counted: Column | bool = True,
) -> DataFrame:
    """Merge spans and add ``member_count``, the distinct count of ``members`` matching ``counted``.

    Distinct counts are not additive across slots. Each member's slots are therefore labelled with
    their streak and aggregated per member, which avoids collecting a streak's members into one row.
    """
    slots = aggregate_by_slot(spans, gap, keys, NO_TOTALS)
    slot_labels = number_streaks(slots, gap, keys).select("slot", *keys, "streak_no")
    labelled_slots = join_null_safe(
        aggregate_by_slot(spans, gap, [*keys, *members]), slot_labels, ["slot", *keys]
    )
    member_spans = aggregate_spans(labelled_slots, [*keys, "streak_no", *members])
    return aggregate_spans(
        member_spans.withColumn("member_count", F.lit(counted).cast("bigint")),
        [*keys, "streak_no"],
        {**TRIP_TOTALS, "member_count": F.sum},
    )


def streak_bounds(gap: timedelta) -> list[Column]:
    """Return the start, end and duration output columns for a merged span."""
    session_end_ms = end_ms(gap)
    return [
        clock.from_epoch_ms("first_ms").alias("session_start"),
        clock.from_epoch_ms(session_end_ms).alias("session_end"),
        clock.to_minutes(session_end_ms - F.col("first_ms")).alias(DURATION),
    ]


def spans_to_streaks(
    spans: DataFrame, gap: timedelta, *extra_cols: ColumnOrName
) -> DataFrame:
    """Project merged spans to the ten streak output columns, followed by ``extra_cols``.

    ``total_passengers`` is a 32-bit column. Overflow yields null instead of an error, so that two
    messages with extreme passenger counts cannot fail a streaming query.
    """
    streaks = spans.select(
        "*",
        *streak_bounds(gap),
        F.col("passengers").try_cast("int").alias("total_passengers"),
        F.try_divide("total_tips", "tip_count").alias("avg_tip"),
    )
    return streaks.select(*STREAK_COLUMNS, *extra_cols)
