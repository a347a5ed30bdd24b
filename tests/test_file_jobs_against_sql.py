"""Tests that file-based jobs match the reference SQL on the full sample dataset."""

import pytest

from streakline.jobs.chain import run_pipeline
from streakline.jobs.explore import explore
from streakline.jobs.load import load_files, open_trip_table
from streakline.jobs.publish import (
    publish_files,
    publish_files_in_event_order,
    read_published_trips,
)
from streakline.operators.messages import decode_trips
from streakline.operators.sql import (
    CSV_FILE_CTES,
    TRIP_COLUMNS_SQL,
    STATISTICS,
    events,
    select_ranked_pairs,
    streaks,
)
from streakline.schema import TRIP_COLUMNS
from streakline.sources.trip_files import load_archived_files
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def files(spark, sample_dir):
    return load_archived_files(spark, sample_dir)


def test_publishes_every_trip(files, topic, sample_dir):
    publish_files(files, topic)
    reference_sql = f"WITH {CSV_FILE_CTES} SELECT {TRIP_COLUMNS_SQL} FROM file_trips"
    assert_matches_sql(read_published_trips(topic), reference_sql, sample_dir)


def test_publishes_trips_in_event_time_order(files, topic, sample_dir):
    publish_files_in_event_order(files, topic)
    reference_sql = f"""WITH {CSV_FILE_CTES} SELECT row_number() OVER in_order - 1 AS msg_offset, {TRIP_COLUMNS_SQL}
        FROM file_trips
        WINDOW in_order AS (ORDER BY lpep_dropoff_datetime NULLS FIRST, file_name, line_no)"""
    received_df = decode_trips(topic.read()).select("msg_offset", *TRIP_COLUMNS)
    assert_matches_sql(received_df, reference_sql, sample_dir)


def test_load_is_idempotent(spark, files, tmp_path, sample_dir):
    table = open_trip_table(spark, str(tmp_path))
    for _ in range(2):
        load_files(files, table)
    reference_sql = (
        f"WITH {CSV_FILE_CTES} SELECT file_name, {TRIP_COLUMNS_SQL} FROM file_trips"
    )
    assert_matches_sql(table.read().drop("dropoff_date"), reference_sql, sample_dir)


def test_explore_returns_exact_statistics(files, sample_dir):
    tip_stats_df = (
        explore(files).where("column_name = 'tip_amount'").drop("column_name")
    )
    reference_sql = f"""WITH {CSV_FILE_CTES} SELECT count(*) AS row_count, count(value) AS value_count,
        {STATISTICS} FROM (SELECT tip_amount AS value FROM file_trips)"""
    assert_matches_sql(tip_stats_df, reference_sql, sample_dir)


def test_pipeline_ranks_all_pairs(files, tmp_path, sample_dir):
    reference_sql = f"""WITH {CSV_FILE_CTES}, timed AS ({events("file_trips")}), found AS ({streaks("timed")})
        {select_ranked_pairs("found")}"""
    assert_matches_sql(run_pipeline(files, str(tmp_path)), reference_sql, sample_dir)
