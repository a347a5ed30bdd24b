"""Tests for idempotent table writes, the streak store and scratch storage."""

from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from streakline.jobs.landing import set_up_landing_zone
from streakline.jobs.queries import incremental_streaks, validate_trips
from streakline.jobs.upkeep import (
    merge_deliveries,
    add_period,
    open_streak_store,
    retract_trips,
)
from streakline.jobs.validate import open_validated_table, validate
from streakline.operators.streaks import to_trip_spans
from streakline.plans.queries import longest_streaks
from streakline.schema import LANDING_SCHEMA, TRIP_SCHEMA
from streakline.sources.tables import TABLE_SCHEMAS, load_table
from streakline.storage.folders import Folder
from streakline.storage.keyed_table import KeyedTable
from streakline.storage.scratch import materialize, scratch_root, scratch_scope
from streakline.storage.streak_store import StreakStore
from streakline.storage.tables import AppendTable, BatchId, LandingTable, VersionedTable
from tests.brute_force import compute_streaks
from tests.support import (
    assert_same_rows,
    at,
    create_dataframe,
    collect_sorted_rows,
    count_written_rows,
    trip,
    write_tables,
)


def create_failing_dataframe(spark):
    """Return a DataFrame that raises an error when its last row is evaluated."""
    return spark.range(4).selectExpr("IF(id = 3, raise_error('task lost'), id) AS id")


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(Exception, match="task lost"):
        table.append(create_failing_dataframe(spark), BatchId("job", 0))
    assert table.read().count() == 0
    for batch_id in [BatchId("job", 0), BatchId("job", 0), BatchId("other", 0)]:
        table.append(spark.range(2), batch_id)
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,), (1,)]


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "id bigint", partition=F.expr("id div 10")
    )
    table.replace(spark.range(0, 30, 10), BatchId("job", 0), metadata={"step": 1})
    table.replace(spark.range(11, 13), BatchId("job", 1), partitions=["0", "1"])
    table.replace(spark.range(5), BatchId("job", 1))
    with pytest.raises(Exception, match="task lost"):
        table.replace(create_failing_dataframe(spark), BatchId("job", 2))
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(spark.range(21, 22), BatchId("job", 2), partitions=["1"])

    reopened = VersionedTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted_rows(reopened.read()) == [(11,), (12,), (20,)]
    assert reopened.latest().metadata == {"step": 1}


def test_table_deletes_only_its_own_superseded_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    VersionedTable(spark, str(tmp_path), "id bigint").replace(
        spark.range(1), BatchId("earlier")
    )
    existing_paths = set(tmp_path.iterdir())
    table = VersionedTable(spark, str(tmp_path), "id bigint", versions_kept=2)
    for batch_no in range(4):
        table.replace(spark.range(batch_no + 1), BatchId("job", batch_no))
    assert existing_paths <= set(tmp_path.iterdir())
    assert len(list(tmp_path.glob("data-*"))) == 3
    assert table.read().count() == 4


def test_upserts_and_deletes_are_consistent_across_compaction(spark, tmp_path):
    schema, expected = "id int, value int", {}
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], F.isnull("id"), fan_in=2)
    changes = [([1, 2, None], []), ([2, 3], [1, 3]), ([1], [None])] * 2
    for batch_no, (upserted_ids, deleted_ids) in enumerate(changes):
        upserts_df = create_dataframe(
            spark, [(id_, batch_no) for id_ in upserted_ids], schema
        )
        for _ in range(2):
            table.revise(
                upserts_df,
                BatchId("job", batch_no),
                create_dataframe(spark, [*zip(deleted_ids)], "id int"),
            )
        expected = {
            id_: value for id_, value in expected.items() if id_ not in deleted_ids
        }
        expected |= dict.fromkeys(upserted_ids, batch_no)
        assert_same_rows(table.read(), [*expected.items()])
        assert len(table.partitions()["false"]) == (batch_no + 1).bit_count()


def test_landing_table_is_overwritten_and_registered_in_catalog(spark, tmp_path):
    events_df = create_dataframe(
        spark, [(1, at(0, microseconds=1)), (None, None)], LANDING_SCHEMA
    )
    for _ in range(2):
        set_up_landing_zone(spark, f"{tmp_path}/it's here", events_df)
        assert_same_rows(spark.sql("SELECT * FROM processed_events"), events_df)
    assert set_up_landing_zone(spark, str(tmp_path)).read().count() == 0
    with pytest.raises(ValueError, match="already exists"):
        LandingTable(spark, "processed_events", f"{tmp_path}/elsewhere", LANDING_SCHEMA)


def test_late_trip_merges_two_streaks_idempotently(spark, tmp_path):
    archive_df = create_dataframe(
        spark, [trip(at(0), tip=4.0), trip(at(10), tip=None)], TRIP_SCHEMA
    )
    late_df = create_dataframe(
        spark, [(date(2022, 9, 1), *trip(at(5)))], TABLE_SCHEMAS["late_trips"]
    )
    for _ in range(2):
        store = open_streak_store(spark, str(tmp_path))
        add_period(store, archive_df, 1, end=at(10))
        add_period(store, archive_df, 2, start=at(10))
        merge_deliveries(store, late_df)
        assert collect_sorted_rows(
            store.read("first_run", "last_run", "last_delivery")
        ) == [(1, 2, at(0), at(15), 15.0, 3, 3, 3.0, 5.0, 2.5, 1, 2, date(2022, 9, 1))]
    with pytest.raises(ValueError, match="another gap"):
        StreakStore(spark, str(tmp_path), timedelta(minutes=1))


def test_incremental_runs_share_one_scan_and_reruns_do_not_rescan(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    trips = [trip(at(days=day)) for day in range(20)]
    archive_df = create_dataframe(spark, trips, TRIP_SCHEMA).mapInArrow(
        count_rows, TRIP_SCHEMA
    )
    monkeypatch.setattr("streakline.jobs.queries.load_trips", lambda *_: archive_df)
    for _ in range(2):
        result_df = incremental_streaks(spark, "", work_dir=str(tmp_path))
        assert_same_rows(
            result_df.drop("first_run", "last_run"), compute_streaks(trips)
        )
        assert rows_read.value == len(trips)
    # Each run commits a table version, and only the streak rows remain on disk.
    assert len(list(tmp_path.rglob("version-*.json"))) == 4
    assert count_written_rows(tmp_path) == len(trips)


@pytest.mark.parametrize("runs_done", [(), (2,), (1, 2, 3)])
def test_runs_process_only_their_period_when_cutoffs_split_a_slot(
    spark, tmp_path, runs_done
):
    cutoffs = [at(1), at(2, microseconds=500), at(2, microseconds=500)]
    trips = [
        trip(at(0)),
        trip(at(1)),
        trip(at(1)),
        trip(None),
        trip(at(2, microseconds=499), 9),
    ]
    trips += [
        trip(dropoff, None, None, None, None, None, None)
        for dropoff in (at(2), cutoffs[1])
    ]
    data_dir = write_tables(tmp_path / "data", trips=trips)
    store = open_streak_store(spark, f"{tmp_path}/period_streaks")
    for run_no, period in enumerate(pairwise([None, *cutoffs, None]), start=1):
        if run_no in runs_done:
            add_period(store, load_table(spark, data_dir, "trips"), run_no, *period)
    assert collect_sorted_rows(
        incremental_streaks(spark, data_dir, cuts=cutoffs, work_dir=str(tmp_path))
    ) == [
        (None, None, at(2), at(7), 5.0, 0, None, None, None, None, 2, 4),
        (1, 2, at(0), at(6), 6.0, 3, 3, 3.0, 3.0, 1.0, 1, 2),
        (9, 2, at(2), at(7), 5.0, 1, 1, 1.0, 1.0, 1.0, 2, 2),
    ]


def test_merge_finds_multi_week_streaks_and_writes_only_changed_rows(spark, tmp_path):
    gap = timedelta(days=2)
    existing_trips = [trip(at(days=day)) for day in [*range(0, 40, 2), 300]]
    existing_trips += [trip(at(days=21), pu) for pu in range(10, 60)]
    new_trips = [trip(at(days=21)), trip(at(days=40)), trip(at(days=-2))]
    store = StreakStore(spark, str(tmp_path), gap)
    store.merge(
        to_trip_spans(create_dataframe(spark, existing_trips, TRIP_SCHEMA)),
        BatchId("first"),
    )
    initial_row_count = count_written_rows(tmp_path)
    store.merge(
        to_trip_spans(create_dataframe(spark, new_trips, TRIP_SCHEMA)),
        BatchId("second"),
    )
    assert_same_rows(store.read(), compute_streaks(existing_trips + new_trips, gap))
    # One row for the extended streak, plus a tombstone for its previous key.
    assert count_written_rows(tmp_path) == initial_row_count + 2


def test_conflicting_delivery_for_processed_date_is_rejected(spark, tmp_path):
    store = open_streak_store(spark, str(tmp_path))
    original_df, conflicting_df = (
        create_dataframe(
            spark, [(date(2022, 9, 1), *trip(at(minute)))], TABLE_SCHEMAS["late_trips"]
        )
        for minute in (0, 1)
    )
    merge_deliveries(store, original_df)
    with pytest.raises(ValueError, match="delivered on 2022-09-01"):
        merge_deliveries(store, conflicting_df)


def test_retractions_split_streaks_and_are_idempotent_and_permanent(spark, tmp_path):
    trips = [trip(at(minute), tip=float(minute)) for minute in (0, 4, 8, 12, 60, 120)]
    archive_df = create_dataframe(spark, trips, TRIP_SCHEMA)
    store = open_streak_store(spark, str(tmp_path))
    add_period(store, archive_df, 1)
    with pytest.raises(ValueError, match="hold 4 trips, but 3 were given"):
        retract_trips(store, archive_df.where("tip_amount > 0"), "tip_amount = 4")
    for condition in (
        "tip_amount IN (4, 60)",
        "tip_amount IN (4, 60)",
        "tip_amount IN (4, 12)",
    ):
        retract_trips(store, archive_df, condition)
    expected = compute_streaks([trips[0], trips[2], trips[5]])
    previous_starts = [at(0), at(8), None]
    assert_same_rows(
        store.read("revised_from"),
        [(*row, start) for row, start in zip(expected, previous_starts)],
    )


def test_validation_routes_every_trip_unchanged_to_clean_or_quarantine(
    spark, awkward_dir, tmp_path
):
    trips_df = load_table(spark, awkward_dir, "trips")
    validate(trips_df, load_table(spark, awkward_dir, "zones"), str(tmp_path))
    table = open_validated_table(spark, str(tmp_path))
    clean_df = table.read(["clean"])
    quarantine_df = table.read(["quarantine"])
    combined_df = clean_df.unionByName(quarantine_df).drop("verdict")
    assert collect_sorted_rows(clean_df.select("verdict").distinct()) == [("valid",)]
    assert clean_df.count() and quarantine_df.count()
    assert (
        combined_df.count() == trips_df.count()
        and combined_df.exceptAll(trips_df).isEmpty()
    )


@pytest.mark.parametrize("query", [longest_streaks, validate_trips])
def test_query_can_be_rerun_in_same_work_dir(spark, awkward_dir, tmp_path, query):
    first_df, second_df = (
        query(spark, awkward_dir, work_dir=str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(first_df, second_df)


def test_part_file_mtimes_follow_numeric_order(spark, tmp_path):
    names = ["part-10001-a-c999", "part-10001-a-c1000", "part-100000-a-c000"]
    (tmp_path / "draft").mkdir()
    for name in names:
        (tmp_path / "draft" / name).touch()
    Folder(spark, str(tmp_path)).stamp_in_order("draft", first_ms=5000)
    assert [
        (tmp_path / "draft" / name).stat().st_mtime_ns // 10**6 for name in names
    ] == [*range(5000, 5003)]


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark) as materialize_scoped:
        files = [
            Path(urlparse(uri).path)
            for uri in materialize_scoped(spark.range(3)).inputFiles()
        ]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))


def test_scratch_tables_use_dedicated_checkpoint_subdirectory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(f"{checkpoint_dir}/streakline-" in path for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))
