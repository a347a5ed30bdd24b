"""Query entry points that run the streak analyses on the tables in a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from streakline.functions import clock
from streakline.operators.ranking import longest, rank_pairs
from streakline.operators.streaks import find_streaks
from streakline.operators.trips import project_trips
from streakline.plans import (
    changes,
    distributions,
    groupings,
    membership,
    network,
    pairs,
    rankings,
    timeline,
)
from streakline.schema import DEFAULT_GAP, DROPOFF, STREAK_SCHEMA
from streakline.sources.tables import load_table, load_trips, load_zones
from streakline.storage.scratch import work_path
from streakline.storage.tables import BatchId, VersionedTable


def trips_projection(
    spark: SparkSession, data_dir: str, view: str = "trip_source"
) -> DataFrame:
    """Project the seven trip columns at millisecond precision and register them as a temp view."""
    dropoff_ms = clock.epoch_ms(DROPOFF).alias("dropoff_epoch_ms")
    project_trips(load_trips(spark, data_dir), dropoff_ms).createOrReplaceTempView(view)
    return spark.table(view)


def session_streaks(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Sessionize trips into streaks per zone pair, with duration, trips, passengers, miles and tips."""
    return find_streaks(load_trips(spark, data_dir), gap)


def longest_streaks(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = DEFAULT_GAP,
    work_dir: str | None = None,
) -> DataFrame:
    """Store all streaks, rank them longest first and register the ``longest_streaks`` view."""
    table = VersionedTable(spark, work_path(spark, work_dir, "streaks"), STREAK_SCHEMA)
    table.replace(session_streaks(spark, data_dir, gap), BatchId.unique())
    return rankings.register_ranking(table.read())


def top_streaks(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP, count: int = 10
) -> DataFrame:
    """Return the ``count`` longest streaks in the archive."""
    return longest(session_streaks(spark, data_dir, gap).drop("avg_tip"), count)


def pair_longest_streak(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Rank all zone pairs by their longest streak."""
    return rank_pairs(session_streaks(spark, data_dir, gap))


def daily_top_streaks(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP, count: int = 3
) -> DataFrame:
    """Return each day's top ``count`` zone pairs by the longest streak starting that day."""
    return rankings.rank_pairs_by_day(session_streaks(spark, data_dir, gap), count)


def district_streak_leaderboard(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP, count: int = 5
) -> DataFrame:
    """Return each pickup district's top ``count`` zone pairs by longest streak, with zone names."""
    streaks = session_streaks(spark, data_dir, gap)
    return rankings.rank_pairs_by_district(streaks, load_zones(spark, data_dir), count)


def weekly_pair_rank_moves(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Return each zone pair's weekly rank by longest streak and its week-over-week change."""
    return rankings.compute_weekly_rank_changes(session_streaks(spark, data_dir, gap))


def streaks_without_repeats(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Build streaks from deduplicated trips, so duplicate records do not inflate the totals."""
    return groupings.streaks_of_distinct_trips(load_trips(spark, data_dir), gap)


def pickup_zone_streaks(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Sessionize each pickup zone's trips on pickup time, regardless of destination."""
    return groupings.streaks_per_pickup_zone(load_trips(spark, data_dir), gap)


def district_streaks(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Sessionize trips by district pair, so many zone pairs can contribute to one streak."""
    trips = load_trips(spark, data_dir)
    zones = load_zones(spark, data_dir)
    return groupings.streaks_between_districts(trips, zones, gap)


def trip_streak_membership(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Label each trip with its streak and its position in that streak, for drill-down."""
    return membership.label_trips(load_trips(spark, data_dir), gap)


def streak_change_feed(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Return the inserts, updates and deletes that apply late trips to the published streaks."""
    late_trips = load_table(spark, data_dir, "late_trips")
    return changes.compute_streak_changes(load_trips(spark, data_dir), late_trips, gap)


def pair_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone pair's traffic totals and share of all trips, to identify hot keys."""
    return pairs.compute_traffic_totals(load_trips(spark, data_dir))


def pair_gap_profile(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Profile the waits between each zone pair's drop-offs, to help tune the session gap."""
    return pairs.compute_wait_profile(load_trips(spark, data_dir), gap)


def pair_busiest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone pair's busiest five-minute window, as a measure of peak intensity."""
    return pairs.find_busiest_windows(load_trips(spark, data_dir))


def pair_streak_summary(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Summarize streak counts, durations and the longest pause between streaks per zone pair."""
    return pairs.summarize_streaks(session_streaks(spark, data_dir, gap), gap)


def streak_record_history(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Return the history of each zone pair's longest-streak record."""
    return pairs.find_record_breaking_streaks(session_streaks(spark, data_dir, gap))


def unusual_streaks(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Find streaks that are unusually long for their pair, which busy pairs mask in rankings."""
    return pairs.find_outlier_streaks(session_streaks(spark, data_dir, gap))


def streak_duration_histogram(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Return a histogram of streak durations, with trip and tip totals per bucket."""
    return distributions.duration_histogram(load_trips(spark, data_dir), gap)


def streaks_by_hour_of_week(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Aggregate streak counts and durations by the hour of the week in which streaks start."""
    return distributions.aggregate_by_hour_of_week(
        session_streaks(spark, data_dir, gap), gap
    )


def approx_streak_quantiles(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Return approximate quantiles of streak duration for each pickup zone."""
    return distributions.estimate_length_quantiles(
        session_streaks(spark, data_dir, gap)
    )


def streak_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streak counts, durations and the longest streak across gaps of 1 to 60 minutes."""
    return distributions.sweep_gaps(load_trips(spark, data_dir))


def long_streak_spans(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Return streaks longer than ``gap``, with the active span from first to last trip."""
    return timeline.compute_active_spans(session_streaks(spark, data_dir, gap), gap)


def feed_silences(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Find feed outages: periods with no drop-offs city-wide, which end every open streak."""
    return timeline.find_feed_outages(load_trips(spark, data_dir), gap)


def peak_open_streaks(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Return peak concurrent streaks per hour, a measure of city load and streaming state size."""
    return timeline.compute_hourly_peak_concurrency(
        session_streaks(spark, data_dir, gap)
    )


def daily_streak_coverage(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Return the time covered by streaks per zone pair and day, splitting streaks at midnight."""
    return timeline.compute_daily_coverage(session_streaks(spark, data_dir, gap))


def opposite_streak_overlaps(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Find overlaps between opposite-direction streaks, when cabs could shuttle without waiting."""
    return timeline.find_opposite_direction_overlaps(
        session_streaks(spark, data_dir, gap), gap
    )


def streak_clusters(
    spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Cluster long streaks that share a zone and overlap in time, to show how far surges spread."""
    return network.find_streak_clusters(session_streaks(spark, data_dir, gap))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the graph of observed trips."""
    return network.score_zones(load_trips(spark, data_dir))
