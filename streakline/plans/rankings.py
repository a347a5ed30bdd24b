"""Rankings of streaks and zone pairs by duration: overall, per day, per district and per week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.operators.ranking import (
    best_streak_per_pair,
    get_longest_per_group,
    rank_streaks,
)
from streakline.operators.trips import join_zone_lookup
from streakline.schema import DURATION, PAIR_KEYS, STREAK_SUMMARY_COLUMNS
from streakline.storage.scratch import materialize


def register_ranking(streaks: DataFrame, view: str = "longest_streaks") -> DataFrame:
    """Rank the current snapshot of stored streaks and register it as the temp view ``view``."""
    rank_streaks(streaks.drop("avg_tip")).createOrReplaceTempView(view)
    return streaks.sparkSession.table(view)


def rank_pairs_by_day(streaks: DataFrame, count: int) -> DataFrame:
    """Return each day's top ``count`` zone pairs by the longest streak starting that day."""
    with_date = streaks.select(
        clock.date_of("session_start").alias("streak_date"), *STREAK_SUMMARY_COLUMNS
    )
    longest_per_pair = best_streak_per_pair(with_date, "streak_date")
    top_pairs = get_longest_per_group(
        longest_per_pair, ["streak_date"], count, "day_rank"
    )
    return top_pairs.select("streak_date", "day_rank", *STREAK_SUMMARY_COLUMNS)


def rank_pairs_by_district(
    streaks: DataFrame, zones: DataFrame, count: int
) -> DataFrame:
    """Return each pickup district's top ``count`` zone pairs by longest streak, with zone names."""
    longest_per_pair = best_streak_per_pair(streaks.select(*STREAK_SUMMARY_COLUMNS))
    with_district = join_zone_lookup(
        longest_per_pair,
        zones,
        "pu_location",
        pu_district="district",
        pu_zone_name="zone_name",
    )
    top_pairs = get_longest_per_group(
        with_district, ["pu_district"], count, "district_rank"
    )
    return join_zone_lookup(
        top_pairs, zones, "do_location", do_zone_name="zone_name"
    ).select(
        "pu_district",
        "district_rank",
        "pu_zone_name",
        "do_zone_name",
        *STREAK_SUMMARY_COLUMNS
    )


def compute_weekly_rank_changes(streaks: DataFrame) -> DataFrame:
    """Compute each zone pair's weekly rank by longest streak and its week-over-week change.

    Weeks start on Monday. Ties share a rank, so ranks are computed over each week's distinct
    durations, which are far fewer than its pairs.
    """
    weekly_longest = materialize(
        streaks.groupBy(
            clock.week_start("session_start").alias("week_start"), *PAIR_KEYS
        ).agg(F.max(DURATION).alias("longest_minutes"))
    )
    rank_keys = ["week_start", "longest_minutes"]
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("longest_minutes"))
    week_rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        weekly_longest.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, week_rank.alias("week_rank"))
    )

    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy(F.unix_date("week_start"))
    previous_week_window = pair_window.rangeBetween(-7, -7)
    return (
        weekly_longest.join(ranks, rank_keys)
        .select("week_start", *PAIR_KEYS, "longest_minutes", "week_rank")
        .withColumn("previous_rank", F.max("week_rank").over(previous_week_window))
        .withColumn("places_gained", F.col("previous_rank") - F.col("week_rank"))
    )
