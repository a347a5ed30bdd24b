"""Late data audits: which trips the watermark drops, why, and the impact on the results.

Each ``messages`` argument holds the rows of a topic, in any order.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import sum_or_zero
from streakline.operators.lateness import compute_offset_ranges, with_watermark
from streakline.operators.messages import decode_trips
from streakline.operators.statistics import exact_quantiles
from streakline.operators.streaks import end_ms, merge_spans
from streakline.operators.trips import pair_columns
from streakline.schema import (
    DEFAULT_DELAY,
    DEFAULT_GAP,
    DROPOFF,
    EVENT_COLUMNS,
    PAIR_KEYS,
)
from streakline.storage.scratch import materialize

SWEPT_DELAY_SECONDS = (0, 5, 30, 60, 300, 1800, 3600, 86400)

_LAG_QUANTILES = {"median_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def find_late_trips(messages: DataFrame, delay: timedelta = DEFAULT_DELAY) -> DataFrame:
    """Return the trips that are behind the watermark on arrival, and how late each one is."""
    late_trips = _decode_with_watermarks(messages, delay).where("is_late")
    return late_trips.select(
        "msg_offset",
        *PAIR_KEYS,
        clock.from_epoch_ms("last_ms").alias("dropoff_time"),
        clock.from_epoch_ms("watermark_ms").alias("watermark_time"),
        (F.col("watermark_ms") - F.col("last_ms")).alias("late_by_ms"),
    )


def sweep_delays(
    messages: DataFrame, delay_seconds: Sequence[int] = SWEPT_DELAY_SECONDS
) -> DataFrame:
    """Count the late trips and affected zone pairs for each candidate watermark delay."""
    lag_ms = F.col("latest_ms") - F.col("last_ms")
    late_counts = (
        F.count_if(lag_ms > seconds * clock.SECOND_MS).alias(f"late_{seconds}")
        for seconds in delay_seconds
    )
    events = _decode_with_watermarks(messages, timedelta(0))
    pair_counts = events.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("trips"), *late_counts
    )

    def summarize_delay(seconds: int) -> Column:
        late_count = F.col(f"late_{seconds}")
        return F.struct(
            F.lit(seconds).alias("delay_seconds"),
            sum_or_zero("trips").alias("total_trips"),
            sum_or_zero(late_count).alias("late_trips"),
            (F.sum(late_count) / F.sum("trips")).alias("late_share"),
            F.count_if(late_count > 0).alias("pairs_affected"),
        )

    summaries = pair_counts.agg(
        F.array(*map(summarize_delay, delay_seconds)).alias("summaries")
    )
    return summaries.select(F.inline("summaries"))


def find_watermark_jumps(
    messages: DataFrame, delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Return messages that advanced the watermark past other trips, with ``trips_made_late``.

    A late trip is attributed to the first message with the maximum drop-off time seen before it.
    Grouping both by that time avoids a join and allows map-side aggregation when one message makes
    millions of trips late. ``lead_ms`` is positive when the drop-off time is after the message's
    append time.
    """
    events = _decode_with_watermarks(messages, delay, "appended_at")
    advances_watermark = F.isnull("latest_ms") | (F.col("last_ms") > F.col("latest_ms"))
    jump_message_columns = (
        F.max(F.when(advances_watermark, F.col(name))).alias(name)
        for name in ("msg_offset", *PAIR_KEYS, "appended_at")
    )
    jumps = (
        events.where(F.col("is_late") | advances_watermark)
        .groupBy(F.greatest("last_ms", "latest_ms").alias("dropoff_ms"))
        .agg(F.count_if("is_late").alias("trips_made_late"), *jump_message_columns)
    )
    return jumps.where(F.col("trips_made_late") > 0).select(
        "msg_offset",
        *PAIR_KEYS,
        clock.from_epoch_ms("dropoff_ms").alias("dropoff_time"),
        (F.col("dropoff_ms") - clock.epoch_ms("appended_at")).alias("lead_ms"),
        "trips_made_late",
    )


def compare_without_late_trips(
    messages: DataFrame, gap: timedelta = DEFAULT_GAP, delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Compare streak count and max duration with and without late trips, per affected zone pair."""
    scenarios = F.when(F.col("is_late"), F.lit([True])).otherwise(F.lit([True, False]))
    spans = _decode_with_watermarks(messages, delay).select(
        *PAIR_KEYS,
        F.col("last_ms").alias("first_ms"),
        "last_ms",
        F.col("is_late").cast("bigint").alias("late"),
        F.explode(scenarios).alias("counts_all"),
    )
    streaks = merge_spans(spans, gap, [*PAIR_KEYS, "counts_all"], {"late": F.sum})
    includes_late = F.col("counts_all")
    minutes = clock.to_minutes(end_ms(gap) - F.col("first_ms"))
    comparison = streaks.groupBy(*PAIR_KEYS).agg(
        F.sum("late").alias("late_trips"),
        F.count_if(includes_late).alias("streaks_all"),
        F.count_if(~includes_late).alias("streaks_on_time"),
        F.max(F.when(includes_late, minutes)).alias("longest_all_minutes"),
        F.max(F.when(~includes_late, minutes)).alias("longest_on_time_minutes"),
    )
    return comparison.where(F.col("late_trips") > 0)


def profile_delivery_lag(messages: DataFrame) -> DataFrame:
    """Profile the lag in seconds from drop-off time to topic append time, per arrival date.

    Quantiles are exact. ``early_trips`` counts trips appended before their drop-off time because
    of clock skew.
    """
    lag_ms = clock.epoch_ms("appended_at") - clock.epoch_ms(DROPOFF)
    lags = materialize(
        decode_trips(messages, [DROPOFF]).select(
            clock.date_of("appended_at").alias("arrival_date"),
            (lag_ms / clock.SECOND_MS).alias("value"),
        )
    ).dropna()
    daily_stats = lags.groupBy("arrival_date").agg(
        F.count("*").alias("trip_rows"),
        F.count_if(F.col("value") < 0).alias("early_trips"),
        F.max("value").alias("max_seconds"),
    )
    quantiles = exact_quantiles(lags, ["arrival_date"], _LAG_QUANTILES)
    return daily_stats.join(quantiles, "arrival_date").select(
        "arrival_date", "trip_rows", "early_trips", *_LAG_QUANTILES, "max_seconds"
    )


def _decode_with_watermarks(
    messages: DataFrame, delay: timedelta, *extra_cols: str
) -> DataFrame:
    """Decode trips and add the watermark in effect when each arrived. Payloads are decoded once."""
    decoded_trips = decode_trips(messages, EVENT_COLUMNS).select(
        "msg_offset",
        *pair_columns(),
        clock.epoch_ms(DROPOFF).alias("last_ms"),
        *extra_cols,
    )
    events = materialize(decoded_trips).where(F.isnotnull("last_ms"))
    return with_watermark(events, compute_offset_ranges(events), delay)
