"""Queries that run each model on the tables in a data directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from streakline.models import continuation, demand, rhythms, tips
from streakline.schema import DEFAULT_GAP
from streakline.sources.tables import load_trips

# By default, models are trained on 1 to 24 August 2022 and evaluated on later data.
DEFAULT_START = datetime(2022, 8, 1)
DEFAULT_CUTOFF = datetime(2022, 8, 25)


def tip_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on trips before the cutoff and predict tips for those at or after it."""
    return tips.evaluate_on_holdout(load_trips(spark, data_dir), cutoff)


def streaks_with_filled_tips(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Return streaks that have missing tips, with totals that include the imputed values."""
    trips = load_trips(spark, data_dir)
    return tips.impute_streak_tips(trips, tips.TipModel.fit(trips), gap)


def streak_continuation_model(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = DEFAULT_GAP,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the streak continuation probability for each drop-off at or after the cutoff."""
    return continuation.score_later_dropoffs(load_trips(spark, data_dir), cutoff, gap)


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_START,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for the week after the cutoff."""
    return demand.backtest_week(load_trips(spark, data_dir), start, cutoff)


def pair_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zone pairs into four clusters by hourly profile, such as morning or night routes."""
    return rhythms.cluster_pairs_by_time_profile(load_trips(spark, data_dir))
