"""End-to-end pipeline: publish files to a topic, build streaks and rank zone pairs."""

from datetime import timedelta

from pyspark.sql import DataFrame

from streakline.jobs.publish import publish_files
from streakline.operators.ranking import rank_pairs
from streakline.schema import DEFAULT_GAP, STREAK_SCHEMA
from streakline.sources.topics import FolderTopic
from streakline.sources.trip_files import TripFiles
from streakline.storage.folders import unique_name
from streakline.storage.tables import LandingTable
from streakline.streaming.replay import ReplayJob

STREAKS_TABLE = "landed_streaks"


def run_pipeline(
    files: TripFiles, work_dir: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Publish the files, replay the topic into a recreated landing table, and rank its zone pairs.

    Each run uses a new directory under ``work_dir``, so it always starts from an empty topic.
    """
    spark = files.lines.sparkSession
    run_dir = f"{work_dir}/{unique_name('run')}"
    landing_table = LandingTable.recreate(spark, STREAKS_TABLE, run_dir, STREAK_SCHEMA)
    topic = FolderTopic(spark, f"{run_dir}/topic")
    publish_files(files, topic, problems_path=f"{run_dir}/problems")
    ReplayJob(topic, landing_table, f"{run_dir}/state", gap).run()
    return rank_pairs(landing_table.read())
