"""Tests for reading, publishing and loading input CSV files."""

import os
import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from streakline.audits.queries import trip_file_head
from streakline.jobs.explore import explore
from streakline.jobs.load import load_files, open_trip_table
from streakline.jobs.progress import SendProgressLogger
from streakline.jobs.publish import (
    PublishReport,
    publish_files,
    publish_files_in_event_order,
)
from streakline.jobs.queries import publish_timing_report
from streakline.operators.sql import CSV_FILE_CTES, TRIP_COLUMNS_SQL
from streakline.schema import TRIP_COLUMNS
from streakline.sources.text_files import read_lines
from streakline.sources.topics import FolderTopic
from streakline.sources.trip_files import TripFiles
from streakline.storage.scratch import materialize
from streakline.streaming.watch import WatchJob
from tests import brute_force
from tests.support import (
    CSV_HEADER,
    assert_matches_sql,
    at,
    csv_line,
    collect_sorted_rows,
    count_written_rows,
    run_sql,
    trip,
    write_gzip,
)


def create_gzip_source(spark, folder, **files):
    """Write the given trips to gzipped CSV files and open the folder as ``TripFiles``."""
    for name, trips in files.items():
        write_gzip(folder / f"{name}.csv.gz", [CSV_HEADER, *map(csv_line, trips)])
    return TripFiles.open(spark, [str(folder)])


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    trip_a = trip(at(1), 3, 4, 2, 1.5, 0.25)
    trip_b = trip(at(2), 5, 6, None, 2.5, 0.75)
    reversed_header = ",".join(reversed(CSV_HEADER.split(",")))
    write_gzip(
        tmp_path / "a+b c.csv.gz",
        [f"\ufeff{CSV_HEADER}", csv_line(trip_a)],
        line_end="\r\n",
    )
    (tmp_path / "plain.csv").write_text(
        f'note,{reversed_header}\n\n"x, ""y""",{csv_line(trip_b[::-1])}'
    )
    assert collect_sorted_rows(TripFiles.open(spark, [str(tmp_path)]).trips()) == [
        ("a+b c.csv.gz", 2, *trip_a),
        ("plain.csv", 3, *trip_b),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "long.txt").write_text("".join(f"{n}\n" for n in range(1, 2001)))
    lines_df = read_lines(spark, [str(tmp_path / "long.txt")])
    assert collect_sorted_rows(lines_df) == [
        ("long.txt", n, str(n)) for n in range(1, 2001)
    ]


def test_reads_multipart_files(spark, tmp_path):
    write_gzip(tmp_path / "file_name=01/first_line=1/part.gz", ["one", "two"])
    write_gzip(tmp_path / "file_name=01/first_line=3/part.gz", ["three"])
    lines_df = read_lines(spark, [str(tmp_path)])
    assert collect_sorted_rows(lines_df) == [
        ("01", 1, "one"),
        ("01", 2, "two"),
        ("01", 3, "three"),
    ]


def test_duplicate_file_names_raise(spark, tmp_path):
    paths = [
        write_gzip(tmp_path / subdir / "trips.csv.gz", [CSV_HEADER])
        for subdir in ("east", "west")
    ]
    with pytest.raises(Exception, match="both named trips.csv.gz"):
        read_lines(spark, paths)


def test_rejected_files_and_lines_are_reported(spark, tmp_path, caplog):
    # The malformed lines are synthetic test data.
    valid_line = csv_line(trip(at(1)))
    write_gzip(
        tmp_path / "in/a.gz",
        [CSV_HEADER, valid_line, f"{valid_line},surplus", f'"{valid_line}'],
    )
    write_gzip(
        tmp_path / "in/b.gz", [CSV_HEADER.removesuffix(",tip_amount"), valid_line]
    )
    files = TripFiles.open(spark, [f"{tmp_path}/in"])
    with caplog.at_level("INFO", "streakline"):
        assert files.parse(materialize).report_problems(f"{tmp_path}/problems") == (
            1,
            2,
        )
    assert "b.gz: lacks tip_amount" in caplog.text
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/problems").drop("line_text")
    ) == [
        ("a.gz", 3, "more fields than the header"),
        ("a.gz", 4, "broken quoting"),
        ("b.gz", None, "lacks tip_amount"),
    ]
    assert files.trips().count() == 1


@pytest.mark.parametrize("job", ["publish", "load", "log only"])
def test_all_parse_errors_are_reported(spark, tmp_path, caplog, job):
    # The malformed files are synthetic test data.
    for i in range(30):
        write_gzip(tmp_path / f"in/{i}.gz", [f"column{i}"])
    write_gzip(tmp_path / "in/quotes.gz", [CSV_HEADER, *['"open'] * 30])
    files = TripFiles.open(spark, [f"{tmp_path}/in"])
    output_dir = f"{tmp_path}/output"
    if job == "log only":
        files.parse(materialize).report_problems(None)
        assert caplog.text.count("rejected line") == caplog.text.count(": lacks") == 30
        return
    if job == "publish":
        publish_files(files, sink := FolderTopic(spark, output_dir))
    else:
        load_files(files, sink := open_trip_table(spark, output_dir))
    report_path = re.search(
        r"30 files refused, 30 lines rejected; see (\S+)", caplog.text
    )[1]
    assert (
        report_path.startswith(output_dir)
        and spark.read.parquet(report_path).count() == 60
    )
    assert sink.read().isEmpty()


def test_header_detection_avoids_sort_and_lines_are_split_once(spark, tmp_path, capsys):
    def explain_and_materialize(df, **options):
        df.explain()
        return materialize(df, **options)

    lines_df = read_lines(
        spark, [write_gzip(tmp_path / "a.gz", [CSV_HEADER, csv_line(trip(at(1)))])]
    )
    files = TripFiles.from_lines(lines_df, explain_and_materialize)
    assert "Sort" not in capsys.readouterr().out
    files.parse(explain_and_materialize).trips().explain()
    assert capsys.readouterr().out.count("split(") == 1


def test_progress_logs_live_record_counts_for_current_send_only(spark, caplog):
    progress = SendProgressLogger(spark, total=70, every=20)
    with caplog.at_level("INFO", "streakline"), progress.sending():
        progress.meter(spark.range(45)).collect()
        SendProgressLogger(spark, total=1000).meter(spark.range(1000)).collect()
        time.sleep(0.5)
        assert re.findall(r"sent (\d+) of 70", caplog.text) == ["20", "40"]
        progress.meter(spark.range(25)).collect()
    reports = progress.reports().orderBy("records_sent").collect()
    assert [report[:4] for report in reports] == [
        *(("sending", sent, 70, 100 * sent / 70) for sent in (20, 40, 60)),
        ("complete", 70, 70, 100.0),
    ]
    assert (
        0
        < reports[1].elapsed_seconds
        < reports[2].elapsed_seconds
        <= reports[3].elapsed_seconds
    )


def test_watcher_publishes_each_file_name_once_across_restarts_and_failures(
    topic, tmp_path, monkeypatch
):
    def write_input_file(name: str, *lines: str) -> str:
        return write_gzip(tmp_path / "in" / name, list(lines))

    def fail(*_):
        raise OSError("power cut")

    line_a = csv_line(trip(at(1)))
    line_b = csv_line(trip(at(2)))
    write_input_file("a [1]+%41.gz", CSV_HEADER, line_a, '"made-up broken line')
    job = WatchJob(f"{tmp_path}/in", topic, f"{tmp_path}/state")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(job.handled, "append", fail)
        job.run()
    job.run()

    write_input_file("again/a [1]+%41.gz", CSV_HEADER, line_b)
    write_input_file("empty.gz")
    os.utime(write_input_file("old.gz", CSV_HEADER, line_a), (1, 1))
    for _ in range(2):
        WatchJob(f"{tmp_path}/in", topic, f"{tmp_path}/state").run()
        assert (
            brute_force.trips_in(collect_sorted_rows(topic.read())) == [trip(at(1))] * 2
        )
    assert collect_sorted_rows(job.handled.read()) == [
        ("a [1]+%41.gz", "published", 1, 1),
        ("empty.gz", "refused", 0, 0),
        ("old.gz", "published", 1, 0),
    ]


def test_publish_creates_topic_then_appends(spark, tmp_path):
    trips = [trip(at(minute)) for minute in (9, 1, 5)]
    files = create_gzip_source(spark, tmp_path / "in", a=trips[:2], b=trips[2:])
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    assert publish_files(files, topic).records_sent == 3
    assert publish_files_in_event_order(files, topic).count() == 3

    messages = collect_sorted_rows(topic.read())
    sent_trips = brute_force.trips_in(messages)
    assert len({offset for offset, _, _ in messages}) == 6
    assert sorted(sent_trips[:3]) == sent_trips[3:] == sorted(trips)
    file_metadata = [
        pq.read_metadata(path) for path in tmp_path.glob("topic/*/*.parquet")
    ]
    assert {
        meta.row_group(0).column(2).compression
        for meta in file_metadata
        if meta.num_rows
    } == {"GZIP"}


def test_timing_report_counts_every_trip(spark, data_dir):
    ((record_count, seconds, rate),) = publish_timing_report(spark, data_dir).collect()
    assert (
        record_count
        == run_sql(
            f"WITH {CSV_FILE_CTES} SELECT line_no FROM file_trips", data_dir
        ).num_rows
    )
    assert seconds > 0 and rate == pytest.approx(record_count / seconds)


def test_throughput_is_none_when_elapsed_time_is_zero():
    assert PublishReport(10, 0.0).records_per_second is None


def test_reloading_a_file_replaces_its_rows_across_all_dates(spark, tmp_path):
    table = open_trip_table(spark, f"{tmp_path}/table")
    initial_files = {
        "a": [trip(at(days=0)), trip(at(days=1)), trip(None)],
        "b": [trip(at(days=1), 7)],
    }
    load_files(
        create_gzip_source(
            spark, tmp_path / "first", c=[trip(at(days=5))], **initial_files
        ),
        table,
    )
    initial_row_count = count_written_rows(tmp_path / "table")

    load_files(
        create_gzip_source(spark, tmp_path / "again", a=[trip(at(days=2))]), table
    )
    assert collect_sorted_rows(table.read().drop("dropoff_date")) == [
        ("a.csv.gz", *trip(at(days=2))),
        ("b.csv.gz", *trip(at(days=1), 7)),
        ("c.csv.gz", *trip(at(days=5))),
    ]
    # One new trip, plus a tombstone for each of the file's three previous dates.
    assert count_written_rows(tmp_path / "table") == initial_row_count + 4


def test_explore_logs_counts_types_and_first_trips(spark, tmp_path, caplog):
    lines = [f"{csv_line(trip(at(minute)))},x" for minute in range(7)]
    files = TripFiles.open(
        spark, [write_gzip(tmp_path / "a.gz", [f"{CSV_HEADER},note", *lines])]
    )
    with caplog.at_level("INFO", "streakline"):
        explore(files)
    assert "7 rows in 1 files with 8 columns" in caplog.text
    assert "kept 7 trips with 7 columns" in caplog.text
    assert "tip_amount double" in caplog.text
    assert "trip 5: " in caplog.text and "trip 6: " not in caplog.text
    assert brute_force.decode(caplog.messages[-1].partition("message: ")[2]) == trip(
        at(0)
    )


def test_explore_logs_every_header_layout(spark, tmp_path, caplog):
    for i in range(31):
        write_gzip(
            tmp_path / f"{i}.gz", [f"{CSV_HEADER},extra{i}", csv_line(trip(at(1)))]
        )
    with caplog.at_level("INFO", "streakline"):
        explore(TripFiles.open(spark, [str(tmp_path)]))
    assert caplog.text.count("1 rows in 1 files with 8 columns") == 31
    assert "in all 31 rows in 31 files with 31 layouts" in caplog.text


def test_preview_shows_five_trips_and_one_message_per_file(spark, data_dir):
    preview_df = trip_file_head(spark, data_dir)
    expected_sql = f"""WITH {CSV_FILE_CTES} SELECT file_name, line_no, {TRIP_COLUMNS_SQL} FROM file_trips
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 5"""
    assert_matches_sql(
        preview_df.select("file_name", "line_no", *TRIP_COLUMNS), expected_sql, data_dir
    )
    previous_file = None
    for file_name, _, *values, sample_message in collect_sorted_rows(preview_df):
        assert brute_force.decode(sample_message) == (
            None if file_name == previous_file else tuple(values)
        )
        previous_file = file_name
