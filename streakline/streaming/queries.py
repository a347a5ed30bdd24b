"""Query wrappers that run each streaming job to the end of the archived topic and then stop.

Each stores its state and results under ``work_dir``, or in scratch space if none is given. When
rerun with the same ``work_dir``, a query processes only the files added since the previous run.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from streakline.operators.messages import decode_streaks, decode_trips
from streakline.schema import (
    DEFAULT_DELAY,
    DEFAULT_GAP,
    PAIR_KEYS,
    STREAK_SCHEMA,
    TRIP_SCHEMA,
)
from streakline.sources.tables import load_zones, stream_parquet, table_path
from streakline.sources.topics import FolderTopic, open_archived_topic
from streakline.storage.scratch import work_path
from streakline.storage.tables import AppendTable
from streakline.streaming import windows
from streakline.streaming.alerts import ALERT_SCHEMA, AlertJob
from streakline.streaming.console import TextFileSink
from streakline.streaming.ingest import DistinctTripsJob, IngestJob
from streakline.streaming.monitors import HotPairsJob, MetricsJob
from streakline.streaming.replay import ReplayJob
from streakline.streaming.sinks import Leaderboard, TopicSink
from streakline.streaming.source import DEFAULT_VIEW, StatementJob
from streakline.streaming.streaks import LenientStreakJob, StreakJob

_PICKUP_ZONE_TOTALS_SQL = f"""
SELECT pulocationid AS pu_location, count(*) AS message_count,
    count(lpep_pickup_datetime) AS trip_count, sum(passenger_count) AS total_passengers,
    sum(trip_distance) AS total_distance, sum(tip_amount) AS total_tips,
    max(lpep_dropoff_datetime) AS last_dropoff
FROM {DEFAULT_VIEW} GROUP BY pulocationid"""


def stream_session_streaks(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = DEFAULT_GAP,
    delay: timedelta = DEFAULT_DELAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the main job over the trip topic and return the closed streaks it emitted."""
    job_dir = work_path(spark, work_dir, "streak_stream")
    table = _open_streak_table(spark, job_dir)
    StreakJob(open_archived_topic(spark, data_dir), table, job_dir, gap, delay).run()
    return table.read()


def stream_streaks_to_console(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = DEFAULT_GAP,
    delay: timedelta = DEFAULT_DELAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Write closed streaks to text files, one per line, and read the output back."""
    job_dir = work_path(spark, work_dir, "printed_streaks")
    sink = TextFileSink(spark, f"{job_dir}/results", STREAK_SCHEMA)
    StreakJob(open_archived_topic(spark, data_dir), sink, job_dir, gap, delay).run()
    return sink.read()


def stream_source_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = _PICKUP_ZONE_TOTALS_SQL,
    delay: timedelta = DEFAULT_DELAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Register the topic as ``trip_stream`` and run SQL on it (default: totals per pickup zone)."""
    job_dir = work_path(spark, work_dir, "statement")
    topic = open_archived_topic(spark, data_dir)
    job = StatementJob(topic, statement, f"{job_dir}/results", job_dir, delay=delay)
    job.run()
    return job.table.read()


def stream_open_streaks(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = DEFAULT_GAP,
    delay: timedelta = DEFAULT_DELAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the streaks still open in the main job's state at the end of the topic."""
    job_dir = work_path(spark, work_dir, "streak_stream")
    table = _open_streak_table(spark, job_dir)
    job = StreakJob(open_archived_topic(spark, data_dir), table, job_dir, gap, delay)
    job.run()
    return job.open_streaks()


def stream_streaks_to_topic(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = DEFAULT_GAP,
    delay: timedelta = DEFAULT_DELAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish each closed streak as JSON to a result topic, and read that topic back."""
    job_dir = work_path(spark, work_dir, "streaks_to_topic")
    results = FolderTopic(spark, f"{job_dir}/results")
    results.create()
    StreakJob(
        open_archived_topic(spark, data_dir), TopicSink(results), job_dir, gap, delay
    ).run()
    return decode_streaks(results.read())


def stream_pair_leaderboard(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = DEFAULT_GAP,
    delay: timedelta = DEFAULT_DELAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of each zone pair's longest closed streak, updated as streaks close."""
    job_dir = work_path(spark, work_dir, "leaderboard")
    leaderboard = Leaderboard(spark, f"{job_dir}/results")
    StreakJob(
        open_archived_topic(spark, data_dir), leaderboard, job_dir, gap, delay
    ).run()
    return leaderboard.read()


def stream_streaks_with_stragglers(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = DEFAULT_GAP,
    delay: timedelta = DEFAULT_DELAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Build streaks, accepting late trips while their streak is open, and flush all at the end."""
    job_dir = work_path(spark, work_dir, "lenient_stream")
    table = _open_streak_table(spark, job_dir)
    job = LenientStreakJob(
        open_archived_topic(spark, data_dir), table, job_dir, gap, delay
    )
    job.run()
    job.close_all()
    return table.read()


def stream_replay_streaks(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = DEFAULT_GAP,
    work_dir: str | None = None,
) -> DataFrame:
    """Replay the whole topic into a streak table, keeping late trips and closing all at the end."""
    job_dir = work_path(spark, work_dir, "replay")
    table = _open_streak_table(spark, job_dir)
    ReplayJob(open_archived_topic(spark, data_dir), table, job_dir, gap).run()
    return table.read()


def stream_streak_alerts(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = DEFAULT_GAP,
    delay: timedelta = DEFAULT_DELAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Emit one alert per streak that reaches 15 minutes, without waiting for it to close."""
    job_dir = work_path(spark, work_dir, "alerts")
    table = AppendTable(spark, f"{job_dir}/results", ALERT_SCHEMA)
    job = AlertJob(open_archived_topic(spark, data_dir), table, job_dir, gap, delay)
    job.run()
    return table.read().unionByName(job.pending_alerts())


def stream_ingest_trips(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the topic into a typed table and a quarantine, and return each message's outcome."""
    job_dir = work_path(spark, work_dir, "ingest")
    job = IngestJob(open_archived_topic(spark, data_dir), f"{job_dir}/results", job_dir)
    job.run()
    return job.outcomes()


def stream_drop_resent_trips(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the topic's trips, keeping the earliest offset of each."""
    job_dir = work_path(spark, work_dir, "distinct_trips")
    job = DistinctTripsJob(
        open_archived_topic(spark, data_dir), f"{job_dir}/results", job_dir
    )
    job.run()
    return job.read()


def stream_ingest_metrics(
    spark: SparkSession,
    data_dir: str,
    delay: timedelta = DEFAULT_DELAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Return hourly volume and throughput, and malformed, no-drop-off, late and accepted counts."""
    job = MetricsJob(
        open_archived_topic(spark, data_dir),
        work_path(spark, work_dir, "metrics"),
        delay,
    )
    job.run()
    return job.read()


def approx_hot_pairs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return approximate counts for zone pairs with at least 0.5% of the stream's trips."""
    job = HotPairsJob(
        open_archived_topic(spark, data_dir), work_path(spark, work_dir, "hot_pairs")
    )
    job.run()
    return job.read()


def stream_tumbling_pair_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the trip archive into a table of hourly totals per zone pair."""
    trips = stream_parquet(spark, table_path(data_dir, "trips"), TRIP_SCHEMA)
    job_dir = work_path(spark, work_dir, "hourly_totals")
    return _run_window_job(windows.compute_pair_totals(trips), PAIR_KEYS, job_dir)


def stream_sliding_district_arrivals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate the topic's arrivals per district in 15-minute windows sliding every 5 minutes."""
    trips = decode_trips(
        open_archived_topic(spark, data_dir).stream(), windows.ARRIVAL_COLUMNS
    )
    arrivals = windows.compute_district_arrivals(trips, load_zones(spark, data_dir))
    return _run_window_job(
        arrivals, windows.DISTRICT_KEYS, work_path(spark, work_dir, "arrivals")
    )


def _open_streak_table(spark: SparkSession, folder: str) -> AppendTable:
    return AppendTable(spark, f"{folder}/results", STREAK_SCHEMA)


def _run_window_job(totals: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    job = windows.WindowTableJob(totals, keys, f"{folder}/results", folder)
    job.run()
    return job.table.read()
