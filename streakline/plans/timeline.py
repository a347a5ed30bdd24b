"""Time-based analyses: active spans, outages, concurrency, daily coverage and two-way overlaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import cumulative_frame
from streakline.operators.streaks import (
    NO_TOTALS,
    aggregate_by_slot,
    aggregate_spans,
    gap_millis,
    lasts_longer_than,
    to_trip_spans,
)
from streakline.schema import DEFAULT_GAP, PAIR_KEYS, STREAK_SUMMARY_COLUMNS


def compute_active_spans(streaks: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Return streaks longer than ``gap``, with the active span from first to last drop-off.

    A streak's duration includes the trailing inactivity gap; the active span does not.
    """
    last_dropoff = F.col("session_end") - clock.interval(
        gap_millis(gap) * clock.MILLISECOND
    )
    span_ms = clock.ms_between("session_start", last_dropoff)
    return streaks.where(lasts_longer_than(gap)).select(
        *STREAK_SUMMARY_COLUMNS,
        last_dropoff.alias("last_dropoff"),
        clock.to_minutes(span_ms).alias("activity_span_minutes"),
    )


def find_feed_outages(trips: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Find periods longer than ``gap`` with no drop-offs in any zone.

    An outage cannot fit inside a gap-wide slot, so it is enough to compare consecutive non-empty
    slots, partitioned by day. Outages that cross midnight are found from one row per day.
    """
    slots = aggregate_by_slot(to_trip_spans(trips), gap, keys=[], totals=NO_TOTALS)
    slots = slots.withColumn("day", clock.period_index("slot", clock.DAY_MS))
    previous_slot_ms = F.lag("last_ms").over(Window.partitionBy("day").orderBy("slot"))
    within_days = slots.select("first_ms", previous_slot_ms.alias("previous_ms"))

    daily_spans = aggregate_spans(slots, ["day"], NO_TOTALS)
    previous_day_ms = F.lag("last_ms").over(Window.orderBy("day"))
    between_days = daily_spans.select("first_ms", previous_day_ms.alias("previous_ms"))

    idle_ms = F.col("first_ms") - F.col("previous_ms")
    outages = within_days.unionByName(between_days).where(idle_ms > gap_millis(gap))
    return outages.select(
        clock.from_epoch_ms("previous_ms").alias("silence_start"),
        clock.from_epoch_ms("first_ms").alias("silence_end"),
        clock.to_minutes(idle_ms).alias("silence_minutes"),
    )


def compute_hourly_peak_concurrency(streaks: DataFrame) -> DataFrame:
    """Compute peak concurrent streaks, measured at streak starts, for each hour that has a start.

    A streak is replicated into every hour it overlaps, so each hour is swept independently.
    """
    start_ms = F.col("start_ms")
    hour_ms = F.col("period_ms")
    open_event = (F.greatest(start_ms, hour_ms), F.lit(1), start_ms >= hour_ms)
    close_event = (F.col("end_ms"), F.lit(-1), F.lit(False))
    deltas = (
        _split_by_period(streaks, clock.HOUR_MS)
        .select(
            hour_ms,
            F.stack(F.lit(2), *open_event, *close_event).alias(
                "at_ms", "change", "starts"
            ),
        )
        .groupBy(hour_ms, "at_ms")
        .agg(F.sum("change").alias("change"), F.count_if("starts").alias("started"))
    )
    cumulative_window = cumulative_frame(Window.partitionBy(hour_ms).orderBy("at_ms"))
    peak_ms = F.min_by("at_ms", F.struct(-F.col("open_streaks"), "at_ms"))
    peaks = (
        deltas.withColumn("open_streaks", F.sum("change").over(cumulative_window))
        .where(F.col("started") > 0)
        .groupBy(hour_ms)
        .agg(
            F.sum("started").alias("streaks_started"),
            F.max("open_streaks").alias("peak_open"),
            clock.from_epoch_ms(peak_ms).alias("peak_at"),
        )
    )
    hour_start = clock.from_epoch_ms(hour_ms).alias("hour_start")
    return peaks.select(hour_start, "streaks_started", "peak_open", "peak_at")


def compute_daily_coverage(streaks: DataFrame) -> DataFrame:
    """Count each zone pair's streaks that overlap each date, and sum the minutes they cover."""
    midnight_ms = F.col("period_ms")
    covered_ms = F.least("end_ms", midnight_ms + clock.DAY_MS) - F.greatest(
        "start_ms", midnight_ms
    )
    service_date = clock.date_of(clock.from_epoch_ms(midnight_ms)).alias("service_date")
    return (
        _split_by_period(streaks, clock.DAY_MS)
        .groupBy(*PAIR_KEYS, service_date)
        .agg(
            F.count("*").alias("streak_count"),
            clock.to_minutes(F.sum(covered_ms)).alias("covered_minutes"),
        )
    )


def find_opposite_direction_overlaps(
    streaks: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Return one row per overlap between two streaks in opposite directions on the same route.

    Only streaks longer than ``gap`` count. Streaks in one direction never overlap, so a streak can
    only start inside the most recent opposite streak. A single sort therefore finds all overlaps.
    """
    is_outbound = F.col("pu_location") < F.col("do_location")
    routes = streaks.where(
        (F.col("pu_location") != F.col("do_location")) & lasts_longer_than(gap)
    ).select(
        F.least(*PAIR_KEYS).alias("zone_a"),
        F.greatest(*PAIR_KEYS).alias("zone_b"),
        is_outbound.alias("is_outbound"),
        "session_start",
        "session_end",
    )
    route_window = Window.partitionBy("zone_a", "zone_b").orderBy(
        "session_start", "is_outbound"
    )

    def get_latest_bound(column_name: str, outbound: bool) -> Column:
        direction_bound = F.when(F.col("is_outbound") == outbound, F.col(column_name))
        return F.max(direction_bound).over(cumulative_frame(route_window))

    candidates = routes.select(
        "zone_a",
        "zone_b",
        get_latest_bound("session_start", outbound=True).alias("outbound_start"),
        get_latest_bound("session_start", outbound=False).alias("return_start"),
        F.col("session_start").alias("overlap_start"),
        get_latest_bound("session_end", outbound=True).alias("outbound_end"),
        get_latest_bound("session_end", outbound=False).alias("return_end"),
    )
    overlap_ms = clock.ms_between("overlap_start", "overlap_end")
    return (
        candidates.dropna(subset=["outbound_end", "return_end"])
        .withColumn("overlap_end", F.least("outbound_end", "return_end"))
        .where(F.col("overlap_end") > F.col("overlap_start"))
        .withColumn("overlap_minutes", clock.to_minutes(overlap_ms))
        .drop("outbound_end", "return_end")
    )


def _split_by_period(streaks: DataFrame, width_ms: int) -> DataFrame:
    """Explode each streak into one row per period of ``width_ms`` milliseconds that it overlaps.

    The period starts at ``period_ms``; the streak covers the interval ``[start_ms, end_ms)``.
    """
    bounds = streaks.select(
        *PAIR_KEYS,
        clock.epoch_ms("session_start").alias("start_ms"),
        clock.epoch_ms("session_end").alias("end_ms"),
    )
    periods = F.sequence(
        clock.period_start("start_ms", width_ms), F.col("end_ms") - 1, F.lit(width_ms)
    )
    return bounds.withColumn("period_ms", F.explode(periods))
