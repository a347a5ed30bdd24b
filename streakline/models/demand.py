"""Forecast hourly pickups per zone for the next week."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import bigint
from streakline.models.evaluation import report_errors, squared_error
from streakline.schema import PICKUP
from streakline.storage.scratch import materialize

# Pseudocount, in trips, that shrinks a zone's hourly pattern towards the citywide seasonality.
_PRIOR_TRIPS = 30
_FIRST_WEEKEND_HOUR = 5 * clock.HOURS_PER_DAY


def count_hourly_pickups(trips: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count ``trips`` per non-null pickup zone and hour (``hour_ms``) in ``[start, end)``."""
    is_in_range = (F.col(PICKUP) >= clock.timestamp_literal(start)) & (
        F.col(PICKUP) < clock.timestamp_literal(end)
    )
    hour_ms = clock.period_start(clock.epoch_ms(PICKUP), clock.HOUR_MS)
    return (
        trips.where(F.isnotnull("pulocationid") & is_in_range)
        .groupBy(F.col("pulocationid").alias("pu_location"), hour_ms.alias("hour_ms"))
        .agg(F.count("*").alias("trips"))
    )


def forecast_week(history: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Forecast the 168 hours from ``end``, given ``count_hourly_pickups`` for ``[start, end)``.

    The forecast is the product of the zone's hourly ``mean_trips``, the citywide hour-of-week
    seasonality, and a zone factor for that hour of a weekday or weekend. The zone factor is shrunk
    towards 1, so low-volume zones follow the citywide pattern instead of overfitting to noise.
    """
    horizon = _build_forecast_horizon(history, start, end)
    expected = F.col("mean_trips") * F.col("weeks_seen")
    seasonal_index = F.coalesce(
        F.try_divide(F.sum("trips_seen"), F.sum(expected)), F.lit(1)
    )
    city_seasonality = horizon.groupBy("hour").agg(seasonal_index.alias("rhythm"))

    is_weekday = F.col("hour") < _FIRST_WEEKEND_HOUR
    window = Window.partitionBy(
        "pu_location", F.col("hour") % clock.HOURS_PER_DAY, is_weekday
    )
    observed = F.sum("trips_seen").over(window)
    seasonal_expected = F.sum(expected * F.col("rhythm")).over(window)
    zone_factor = (_PRIOR_TRIPS + observed) / (_PRIOR_TRIPS + seasonal_expected)
    forecast = F.col("mean_trips") * F.col("rhythm") * zone_factor
    return horizon.join(city_seasonality, "hour").select(
        "pu_location", "hour_ms", "mean_trips", forecast.alias("forecast_trips")
    )


def backtest_week(trips: DataFrame, start: datetime, cutoff: datetime) -> DataFrame:
    """Forecast the week after the cutoff and log MSE against a per-zone mean baseline."""
    counts = materialize(
        count_hourly_pickups(trips, start, cutoff + timedelta(weeks=1))
    )
    history = counts.where(F.col("hour_ms") < clock.to_millis(cutoff - clock.EPOCH))
    scored = materialize(
        forecast_week(history, start, cutoff)
        .join(counts, ["pu_location", "hour_ms"], "left")
        .select(
            "pu_location",
            clock.from_epoch_ms("hour_ms").alias("hour_start"),
            F.coalesce("trips", F.lit(0)).alias("actual_trips"),
            "forecast_trips",
            "mean_trips",
        )
    )
    report_errors(scored, squared_error, "actual_trips", "forecast_trips", "mean_trips")
    return scored.drop("mean_trips")


def _build_forecast_horizon(
    history: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each zone's next 168 hours, with hour-of-week ``trips_seen`` and ``weeks_seen``."""
    start_ms, end_ms = (
        clock.to_millis(timestamp - clock.EPOCH) for timestamp in (start, end)
    )
    if start_ms >= end_ms or start_ms % clock.HOUR_MS or end_ms % clock.HOUR_MS:
        raise ValueError(
            f"the history must be one or more clock hours, not {start} to {end}"
        )
    mean_trips = F.sum("trips") / ((end_ms - start_ms) // clock.HOUR_MS)
    hours = F.sequence(
        bigint(end_ms), bigint(end_ms + clock.WEEK_MS - 1), bigint(clock.HOUR_MS)
    )
    weeks_seen = clock.period_index(F.col("hour_ms") - start_ms, clock.WEEK_MS)
    totals = history.groupBy("pu_location", _hour_of_week()).agg(
        F.sum("trips").alias("trips_seen")
    )
    return (
        history.groupBy("pu_location")
        .agg(mean_trips.alias("mean_trips"))
        .withColumn("hour_ms", F.explode(hours))
        .select("*", _hour_of_week(), weeks_seen.alias("weeks_seen"))
        .join(totals, ["pu_location", "hour"], "left")
        .fillna({"trips_seen": 0})
    )


def _hour_of_week() -> Column:
    return clock.hour_of_week(clock.from_epoch_ms("hour_ms")).alias("hour")
