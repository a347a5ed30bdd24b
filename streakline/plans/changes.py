"""Compute the changelog that late-arriving trips produce for already published streaks."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import full_partition_frame
from streakline.operators.streaks import (
    end_ms,
    aggregate_by_slot,
    merge_spans,
    number_streaks,
    to_trip_spans,
)
from streakline.schema import DEFAULT_GAP, PAIR_KEYS

_TOTALS = {"trip_count": F.sum}


def compute_streak_changes(
    trips: DataFrame, late_trips: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Return the streak inserts, updates and deletes caused by adding ``late_trips`` to ``trips``.

    Streaks are keyed by zone pair and start time, so an earlier start produces a delete and an
    insert. Existing streaks and late trips are sessionized together in one pass, which avoids
    building and diffing two full tables.
    """
    existing_spans = merge_spans(to_trip_spans(trips), gap, totals=_TOTALS).drop(
        "streak_no"
    )
    late_spans = aggregate_by_slot(to_trip_spans(late_trips), gap, totals=_TOTALS).drop(
        "slot"
    )
    all_spans = existing_spans.withColumn("is_late", F.lit(False)).unionByName(
        late_spans.withColumn("is_late", F.lit(True))
    )

    # The first span sets the new streak's start time; existing streaks sort first on ties.
    streak_window = Window.partitionBy("streak_no", *PAIR_KEYS).orderBy(
        "first_ms", "is_late"
    )
    full_streak_window = full_partition_frame(streak_window)
    sessionized_spans = number_streaks(all_spans, gap).select(
        "*",
        (F.row_number().over(streak_window) == 1).alias("leads"),
        F.max("is_late").over(full_streak_window).alias("is_touched"),
        F.max("last_ms").over(full_streak_window).alias("new_last_ms"),
        F.sum("trip_count").over(full_streak_window).alias("new_count"),
    )

    is_first = F.col("leads")
    is_existing = ~F.col("is_late")
    change_type = (
        F.when(~is_existing, "insert").when(is_first, "update").otherwise("delete")
    )
    return sessionized_spans.where(
        F.col("is_touched") & (is_first | is_existing)
    ).select(
        *PAIR_KEYS,
        clock.from_epoch_ms("first_ms").alias("session_start"),
        change_type.alias("change_type"),
        F.when(is_existing, clock.from_epoch_ms(end_ms(gap))).alias("old_end"),
        F.when(is_first, clock.from_epoch_ms(end_ms(gap, "new_last_ms"))).alias(
            "new_end"
        ),
        F.when(is_existing, F.col("trip_count")).alias("old_trip_count"),
        F.when(is_first, F.col("new_count")).alias("new_trip_count"),
    )
