"""Batch jobs exposed as predefined queries over the tables in a data directory.

Each writes its tables under ``work_dir``, or to scratch space if ``work_dir`` is not set.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from streakline.jobs import landing, publish, upkeep, validate
from streakline.operators.trips import project_trips
from streakline.schema import DEFAULT_GAP
from streakline.sources.tables import load_table, load_trips, load_zones
from streakline.sources.topics import FolderTopic
from streakline.sources.trip_files import load_archived_files
from streakline.storage.scratch import work_path

_WEEKLY_BOUNDARIES = (
    datetime(2022, 8, 13),
    datetime(2022, 8, 20),
    datetime(2022, 8, 27),
)


def landing_zone_setup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Drop and recreate the landing table, load the staged events and aggregate them by day."""
    events = load_table(spark, data_dir, "landing_events")
    table = landing.set_up_landing_zone(
        spark, work_path(spark, work_dir, "landing"), events
    )
    return landing.summarize_events_by_day(table)


def publish_timing_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the archive and report record count, time to last acknowledgement and throughput."""
    topic = FolderTopic(spark, work_path(spark, work_dir, "topic"))
    return publish.publish_files(load_archived_files(spark, data_dir), topic).as_row(
        spark
    )


def backfill_trip_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill a topic from the archive, e.g. for a new consumer, and read its trips back."""
    topic = FolderTopic(spark, work_path(spark, work_dir, "topic"))
    publish.publish_trips(project_trips(load_trips(spark, data_dir)), topic)
    return publish.read_published_trips(topic)


def validate_trips(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store valid archived trips, quarantine invalid ones with a reason, and count both per day."""
    trips = load_trips(spark, data_dir)
    zones = load_zones(spark, data_dir)
    return validate.validate(trips, zones, work_path(spark, work_dir, "validated"))


def incremental_streaks(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = DEFAULT_GAP,
    cuts: Sequence[datetime] = _WEEKLY_BOUNDARIES,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the streak table incrementally, merging streaks that span a period boundary."""
    trips = load_trips(spark, data_dir)
    store = upkeep.open_streak_store(
        spark, work_path(spark, work_dir, "period_streaks"), gap
    )
    periods = dict(enumerate(pairwise([None, *sorted(cuts), None]), start=1))
    with upkeep.fold_periods(store, trips, periods) as slots_by_run:
        for run_no, (start, end) in periods.items():
            upkeep.add_period(
                store, trips, run_no, start, end, slots_by_run.get(run_no)
            )
    return store.read("first_run", "last_run")


def merge_late_trips(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = DEFAULT_GAP,
    work_dir: str | None = None,
) -> DataFrame:
    """Store the archive's streaks, then upsert late trips, which add, extend or merge streaks."""
    store = upkeep.open_streak_store(
        spark, work_path(spark, work_dir, "merged_streaks"), gap
    )
    upkeep.add_period(store, load_trips(spark, data_dir), run_no=1)
    upkeep.merge_deliveries(store, load_table(spark, data_dir, "late_trips"))
    return store.read("last_delivery")


def retract_trips_from_streaks(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = DEFAULT_GAP,
    withdrawn: str = "payment_type = 'dispute'",
    work_dir: str | None = None,
) -> DataFrame:
    """Store the archive's streaks, then retract disputed trips, shrinking or splitting streaks."""
    trips = load_trips(spark, data_dir)
    store = upkeep.open_streak_store(
        spark, work_path(spark, work_dir, "revised_streaks"), gap
    )
    upkeep.add_period(store, trips, run_no=1)
    upkeep.retract_trips(store, trips, withdrawn)
    return store.read("revised_from")
