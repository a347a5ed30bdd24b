"""Metrics per zone pair: traffic totals, waits between drop-offs and streak statistics.

A pair's streaks do not overlap, so their count is bounded by the time range, not by trip volume.
Windows partitioned by pair are therefore safe for streaks, but are never used on raw trips.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import preceding_frame, sum_or_zero
from streakline.operators.instants import (
    chunk_window,
    count_waits,
    aggregate_dropoff_instants,
    assign_overlapping_chunks,
)
from streakline.operators.streaks import gap_millis, lasts_longer_than
from streakline.operators.trips import dropoff_date, pair_columns, project_trips
from streakline.schema import DEFAULT_GAP, DURATION, PAIR_KEYS, STREAK_SUMMARY_COLUMNS


def compute_traffic_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trips, trip share, passengers, distance, tips and active days per zone pair."""
    total_trip_count = trips.select(F.count("*")).scalar()
    totals = (
        project_trips(trips, dropoff_date())
        .groupBy(*pair_columns())
        .agg(
            F.count("*").alias("trip_rows"),
            F.sum("passenger_count").alias("total_passengers"),
            F.sum("trip_distance").alias("total_distance"),
            F.sum("tip_amount").alias("total_tips"),
            F.avg("tip_amount").alias("avg_tip"),
            F.count_distinct("dropoff_date").alias("active_days"),
        )
    )
    return totals.select(
        *PAIR_KEYS,
        "trip_rows",
        (F.col("trip_rows") / total_trip_count).alias("trip_share"),
        "total_passengers",
        "total_distance",
        "total_tips",
        "avg_tip",
        "active_days",
    )


def compute_wait_profile(trips: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Compute exact quantiles of each pair's waits between drop-offs, and the share within ``gap``.

    Exact quantiles keep one counter per distinct wait. A pair's waits sum to its time range, so a
    month has fewer than 75,000 distinct values regardless of trip volume.
    """
    waits_within_gap = F.when(F.col("wait_ms") <= gap_millis(gap), F.col("waits"))
    wait_stats = (
        count_waits(aggregate_dropoff_instants(trips, chunk_ms=clock.HOUR_MS))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum("waits").alias("wait_count"),
            F.percentile("wait_ms", [0.5, 0.9], F.col("waits")).alias("quantiles"),
            (F.max("wait_ms") / clock.SECOND_MS).alias("max_seconds"),
            (sum_or_zero(waits_within_gap) / F.sum("waits")).alias("share_within_gap"),
        )
    )
    return wait_stats.select(
        *PAIR_KEYS,
        "wait_count",
        (F.get("quantiles", 0) / clock.SECOND_MS).alias("median_seconds"),
        (F.get("quantiles", 1) / clock.SECOND_MS).alias("p90_seconds"),
        "max_seconds",
        "share_within_gap",
    )


def find_busiest_windows(
    trips: DataFrame, window_duration: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return each zone pair's time window with the most drop-offs, breaking ties by earliest start.

    Every drop-off starts a window of ``window_duration`` with inclusive bounds. Totals are the
    difference of two running sums, because Spark recomputes a sliding frame for each row.
    """
    window_ms = clock.to_millis(window_duration)
    up_to_start = chunk_window().rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    up_to_end = chunk_window().rangeBetween(Window.unboundedPreceding, window_ms)

    def window_total(value: Column) -> Column:
        return F.sum(value).over(up_to_end) - F.sum(value).over(up_to_start) + value

    passengers = window_total(F.coalesce("passengers", F.lit(0)))
    has_passengers = window_total(F.isnotnull("passengers").cast("int")) > 0
    chunk_ms = max(clock.HOUR_MS, 4 * window_ms)
    instants = assign_overlapping_chunks(
        aggregate_dropoff_instants(trips), chunk_ms, look_ahead_ms=window_ms
    )
    windows = instants.select(
        *PAIR_KEYS,
        "at_ms",
        "is_own",
        window_total(F.col("trip_rows")).alias("trip_rows"),
        F.when(has_passengers, passengers).alias("total_passengers"),
    )

    rank_window = Window.partitionBy(*PAIR_KEYS).orderBy(F.desc("trip_rows"), "at_ms")
    ranked = windows.where("is_own").withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked.where(F.col("place") == 1).select(
        *PAIR_KEYS,
        clock.from_epoch_ms("at_ms").alias("window_start"),
        "trip_rows",
        "total_passengers",
    )


def summarize_streaks(streaks: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Summarize streak counts, durations and the longest pause between streaks per zone pair."""
    pause_ms = clock.ms_between(
        F.lag("session_end").over(_pair_window_by_start()), "session_start"
    )
    return (
        streaks.withColumn("pause_ms", pause_ms)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("streak_count"),
            F.count_if(lasts_longer_than(gap)).alias("long_streak_count"),
            F.sum("trip_count").alias("total_trips"),
            F.avg(DURATION).alias("mean_minutes"),
            F.median(DURATION).alias("median_minutes"),
            F.max(DURATION).alias("longest_minutes"),
            clock.to_minutes(F.max("pause_ms")).alias("longest_pause_minutes"),
        )
    )


def find_record_breaking_streaks(streaks: DataFrame) -> DataFrame:
    """Return the streaks that set a duration record for their pair, and when each was beaten."""
    pair_window = _pair_window_by_start()
    previous_max_duration = F.max(DURATION).over(preceding_frame(pair_window))
    return (
        streaks.select(
            *STREAK_SUMMARY_COLUMNS,
            previous_max_duration.alias("previous_record_minutes"),
        )
        .where(F.col(DURATION) > F.coalesce("previous_record_minutes", F.lit(0)))
        .withColumn("beaten_at", F.lead("session_start").over(pair_window))
    )


def find_outlier_streaks(
    streaks: DataFrame, min_streaks: int = 20, min_score: float = 3.0
) -> DataFrame:
    """Return the streaks whose duration ``z_score`` within their pair exceeds ``min_score``.

    Pairs with fewer than ``min_streaks`` streaks, or zero variance in duration, have no outliers.
    """
    pair_window = Window.partitionBy(*PAIR_KEYS)
    with_pair_stats = streaks.select(
        *STREAK_SUMMARY_COLUMNS,
        F.avg(DURATION).over(pair_window).alias("pair_mean_minutes"),
        F.stddev_samp(DURATION).over(pair_window).alias("pair_std_minutes"),
        F.count("*").over(pair_window).alias("pair_streaks"),
    )
    z_score = F.try_divide(
        F.col(DURATION) - F.col("pair_mean_minutes"), "pair_std_minutes"
    )
    return (
        with_pair_stats.withColumn("z_score", z_score)
        .where((F.col("pair_streaks") >= min_streaks) & (F.col("z_score") > min_score))
        .drop("pair_streaks")
    )


def _pair_window_by_start() -> WindowSpec:
    return Window.partitionBy(*PAIR_KEYS).orderBy("session_start")
