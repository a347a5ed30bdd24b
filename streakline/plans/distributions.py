"""Streak duration distributions: overall, by hour of week, by zone and by session gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import is_true, cumulative_frame, sum_or_zero
from streakline.operators.streaks import (
    ROW_TOTAL,
    end_ms,
    aggregate_by_slot,
    gap_millis,
    merge_spans,
    lasts_longer_than,
    to_trip_spans,
)
from streakline.schema import DEFAULT_GAP, DURATION, PAIR_KEYS

SWEEP_GAP_MINUTES = (1, 2, 5, 10, 15, 30, 60)

_LENGTH_QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
_SKETCH_ACCURACY = 1000


def duration_histogram(trips: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Aggregate streaks, trips and tips into duration buckets that double in width from one gap."""
    gap_minutes, remainder_ms = divmod(gap_millis(gap), clock.MINUTE_MS)
    if remainder_ms:
        raise ValueError(f"the buckets need a gap of whole minutes, not {gap}")
    duration_in_gaps = clock.period_index(
        end_ms(gap) - F.col("first_ms"), gap_millis(gap)
    )
    # Use the bit length to compute floor(log2) without floating-point rounding errors.
    bucket_exponent = F.length(F.bin(duration_in_gaps)) - 1
    buckets = (
        merge_spans(to_trip_spans(trips), gap)
        .groupBy(
            (F.pow(2, bucket_exponent).cast("bigint") * gap_minutes).alias(
                "from_minutes"
            )
        )
        .agg(
            F.count("*").alias("streak_count"),
            F.sum("trip_count").alias("total_trips"),
            F.sum("total_tips").alias("total_tips"),
            F.sum("tip_count").alias("tip_count"),
        )
    )
    # With at most 64 buckets, it is safe to collect them into one row to compute their shares.
    collected_buckets = buckets.select(
        F.sum("streak_count").alias("all_streaks"),
        F.collect_list(F.struct("*")).alias("buckets"),
    )
    return collected_buckets.select("all_streaks", F.inline("buckets")).select(
        "from_minutes",
        (2 * F.col("from_minutes")).alias("to_minutes"),
        "streak_count",
        (F.col("streak_count") / F.col("all_streaks")).alias("streak_share"),
        "total_trips",
        "total_tips",
        F.try_divide("total_tips", "tip_count").alias("avg_tip"),
    )


def aggregate_by_hour_of_week(
    streaks: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Aggregate streak counts and durations by start hour, covering all 168 hours of the week."""
    hourly_pair_stats = streaks.groupBy(
        *PAIR_KEYS, clock.hour_of_week("session_start").alias("hour")
    ).agg(
        F.count("*").alias("streaks"),
        F.count_if(lasts_longer_than(gap)).alias("long_streaks"),
        F.sum(DURATION).alias("minutes"),
        F.max(DURATION).alias("longest"),
    )
    all_hours = streaks.sparkSession.range(clock.HOURS_PER_WEEK, numPartitions=1).toDF(
        "hour"
    )
    hour = F.col("hour")
    return (
        hourly_pair_stats.unionByName(all_hours, allowMissingColumns=True)
        .groupBy(
            (hour / clock.HOURS_PER_DAY + 1).cast("int").alias("day_of_week"),
            (hour % clock.HOURS_PER_DAY).cast("int").alias("hour_of_day"),
        )
        .agg(
            sum_or_zero("streaks").alias("streak_count"),
            sum_or_zero("long_streaks").alias("long_streak_count"),
            F.count("streaks").alias("pair_count"),
            (F.sum("minutes") / F.sum("streaks")).alias("mean_minutes"),
            F.max("longest").alias("longest_minutes"),
        )
    )


def estimate_length_quantiles(streaks: DataFrame) -> DataFrame:
    """Estimate streak duration quantiles per pickup zone, within a relative rank error of 0.001."""
    probabilities = list(_LENGTH_QUANTILES.values())
    zone_stats = streaks.groupBy("pu_location").agg(
        F.count("*").alias("streak_count"),
        F.percentile_approx(DURATION, probabilities, _SKETCH_ACCURACY).alias(
            "quantiles"
        ),
        F.max(DURATION).alias("longest_minutes"),
    )
    quantile_cols = (
        F.get("quantiles", i).alias(name) for i, name in enumerate(_LENGTH_QUANTILES)
    )
    return zone_stats.select(
        "pu_location", "streak_count", *quantile_cols, "longest_minutes"
    )


def sweep_gaps(
    trips: DataFrame, gap_minutes: Sequence[int] = SWEEP_GAP_MINUTES
) -> DataFrame:
    """Compute streak counts, the mean duration and the longest streak for each session gap.

    All gaps reuse slots sized to the smallest gap, so the trips are read and sorted only once.
    """
    slots = aggregate_by_slot(
        to_trip_spans(trips), timedelta(minutes=min(gap_minutes)), totals=ROW_TOTAL
    )
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("first_ms")
    slots_with_idle_time = slots.select(
        "*",
        (F.col("first_ms") - F.lag("last_ms").over(pair_window)).alias("wait_before"),
        (F.lead("first_ms").over(pair_window) - F.col("last_ms")).alias("wait_after"),
    )
    streak_starts = {}
    for minutes in gap_minutes:
        start_ms = F.when(_breaks_streak("wait_before", minutes), F.col("first_ms"))
        streak_starts[f"start_{minutes}"] = F.max(start_ms).over(
            cumulative_frame(pair_window)
        )

    summaries = F.array(
        *(_summarize_gap(minutes, F.col(f"start_{minutes}")) for minutes in gap_minutes)
    )
    summary_df = slots_with_idle_time.withColumns(streak_starts).agg(
        summaries.alias("summaries")
    )
    return summary_df.select(F.inline("summaries")).select(
        "gap_minutes",
        "streak_count",
        "lone_streak_count",
        clock.to_minutes("mean_ms").alias("mean_minutes"),
        clock.to_minutes(-F.col("winner.negated_ms")).alias("longest_minutes"),
        "winner.pu_location",
        "winner.do_location",
        clock.from_epoch_ms("winner.start_ms").alias("session_start"),
    )


def _breaks_streak(idle_time_col: str, gap_minutes: int) -> Column:
    """Check whether the idle time exceeds the gap or is null (at a pair's first or last slot)."""
    return ~is_true(F.col(idle_time_col) <= gap_minutes * clock.MINUTE_MS)


def _summarize_gap(gap_minutes: int, start_ms: Column) -> Column:
    """Build a struct of aggregates for one gap, computed over the last slot of each streak."""
    is_streak_end = _breaks_streak("wait_after", gap_minutes)
    duration_ms = end_ms(timedelta(minutes=gap_minutes)) - start_ms
    is_single_trip = (
        is_streak_end & (start_ms == F.col("first_ms")) & (F.col("trip_rows") == 1)
    )
    sort_key = F.struct(
        (-duration_ms).alias("negated_ms"), start_ms.alias("start_ms"), *PAIR_KEYS
    )
    return F.struct(
        F.lit(gap_minutes).alias("gap_minutes"),
        F.count_if(is_streak_end).alias("streak_count"),
        F.count_if(is_single_trip).alias("lone_streak_count"),
        F.avg(F.when(is_streak_end, duration_ms)).alias("mean_ms"),
        F.min(F.when(is_streak_end, sort_key)).alias("winner"),
    )
