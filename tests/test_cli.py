"""End-to-end CLI tests, from input files to rankings."""

import json
import shlex
from datetime import date

import pytest

from streakline.cli.arguments import build_parser
from streakline.cli.commands import run
from streakline.schema import STREAK_SCHEMA
from streakline.storage.tables import AppendTable
from tests.brute_force import compute_streaks
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    at,
    csv_line,
    create_dataframe,
    collect_sorted_rows,
    trip,
    write_gzip,
    write_tables,
)

# A 21-minute streak, a single-trip streak, and a final trip that closes both.
CLOSED_STREAK_TRIPS = [
    *(trip(at(minute)) for minute in (0, 4, 8, 12, 16)),
    trip(at(30), 3),
]
TRIPS = [*CLOSED_STREAK_TRIPS, trip(at(90), 4)]


@pytest.fixture
def streakline(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``~`` to ``tmp_path``."""

    def run_command(command: str) -> None:
        run(
            spark,
            build_parser().parse_args(shlex.split(command.replace("~", str(tmp_path)))),
        )

    return run_command


@pytest.fixture
def result_of(spark, streakline, tmp_path_factory):
    """Return a function that runs a CLI command and reads its output table."""

    def run_and_read_output(command: str):
        output_path = f"{tmp_path_factory.mktemp('result')}/table"
        streakline(f"{command} --output {output_path}")
        return spark.read.parquet(output_path)

    return run_and_read_output


@pytest.fixture(autouse=True)
def delivered_file(tmp_path):
    write_gzip(tmp_path / "trips.csv.gz", [CSV_HEADER, *map(csv_line, reversed(TRIPS))])


@pytest.mark.parametrize("mode", ["exact", "lenient", "live"])
def test_publish_stream_and_rank(spark, streakline, result_of, tmp_path, mode):
    streakline("check-topic ~/topic")
    streakline("publish ~/trips.csv.gz --topic ~/topic --in-event-order")
    streakline(f"stream ~/topic --state ~/state --sink table:~/streaks --mode {mode}")
    streaks_df = AppendTable(spark, f"{tmp_path}/streaks", STREAK_SCHEMA).read()
    assert_same_rows(streaks_df, compute_streaks(CLOSED_STREAK_TRIPS))
    assert result_of("rank ~/streaks --top 1").first().session_duration_minutes == 21


def test_rank_supports_sql_and_pairs_options(spark, result_of, tmp_path):
    create_dataframe(spark, compute_streaks(TRIPS), STREAK_SCHEMA).write.parquet(
        f"{tmp_path}/streaks"
    )
    second_longest_sql = "SELECT pu_location FROM longest_streaks WHERE streak_rank = 2"
    assert collect_sorted_rows(
        result_of(f"rank ~/streaks --sql '{second_longest_sql}'")
    ) == [(3,)]
    pairs_df = result_of("rank ~/streaks --pairs").select("pair_rank", "pu_location")
    assert collect_sorted_rows(pairs_df) == [(1, 1), (2, 3), (3, 4)]


def test_chain_ranks_pairs(result_of):
    ranked_df = result_of("chain ~/trips.csv.gz --work-dir ~/work --gap 4")
    columns = ["pair_rank", "pu_location", "session_duration_minutes"]
    assert collect_sorted_rows(ranked_df.select(columns)) == [
        (1, 1, 20.0),
        (2, 3, 4.0),
        (3, 4, 4.0),
    ]


def test_replay_prints_to_console(streakline, send, capsys):
    send(*reversed(TRIPS))
    streakline("replay ~/topic --state ~/state")
    assert "2022-08-10 12:21:00" in capsys.readouterr().out


def test_explore_and_load(spark, streakline, tmp_path, capsys):
    streakline("explore ~/trips.csv.gz")
    assert "PULocationID" in capsys.readouterr().out
    streakline("load ~/trips.csv.gz --table ~/table --problems ~/problems")
    assert list(tmp_path.glob("table/*/*=2022-08-10_*"))
    assert spark.read.parquet(f"{tmp_path}/problems").isEmpty()


def test_alert_ingest_monitor_and_windows_consume_topic(
    spark, streakline, result_of, send, tmp_path
):
    send(*TRIPS)
    streakline("alert ~/topic --state ~/a --after 10 --table ~/alerts")
    assert spark.read.parquet(f"{tmp_path}/alerts").first().alert_time == at(12)
    streakline("ingest ~/topic ~/archive --state ~/b")
    assert spark.read.parquet(f"{tmp_path}/archive/trips").count() == len(TRIPS)
    assert result_of("monitor ~/topic --state ~/c").first().accepted_count == len(TRIPS)
    assert result_of("monitor ~/topic --state ~/d --hot-pairs").count() == 3
    assert result_of("windows ~/topic --state ~/e --table ~/hours").count() == 3


def test_extend_merge_late_and_withdraw_update_streak_table(
    streakline, result_of, tmp_path
):
    write_tables(tmp_path, trips=TRIPS[1:], late_trips=[(date(2022, 9, 1), *TRIPS[0])])
    streakline("extend ~/trips.parquet --store ~/store --run 1 --end 2022-08-10T12:10")
    streakline(
        "extend ~/trips.parquet --store ~/store --run 2 --start 2022-08-10T12:10"
    )
    merged_df = result_of("merge-late ~/late_trips.parquet --store ~/store")
    assert_same_rows(merged_df, compute_streaks(TRIPS))
    remaining_df = result_of(
        "withdraw ~/trips.parquet --store ~/store --where 'pulocationid = 4'"
    )
    assert_same_rows(
        remaining_df.drop("revised_from"), compute_streaks(CLOSED_STREAK_TRIPS)
    )


def test_sql_queries_trips_published_from_watched_directory(
    streakline, result_of, tmp_path
):
    write_gzip(tmp_path / "in/trips.csv.gz", [CSV_HEADER, *map(csv_line, TRIPS)])
    assert result_of(
        "watch ~/in --topic ~/topic --state ~/a"
    ).first().trips_sent == len(TRIPS)
    count_df = result_of(
        "sql ~/topic 'SELECT count(*) FROM t' --view t --state ~/b --table ~/count"
    )
    assert collect_sorted_rows(count_df) == [(len(TRIPS),)]


def test_alert_prints_provisional_alerts(streakline, send, capsys):
    send(*CLOSED_STREAK_TRIPS[:5])
    streakline("alert ~/topic --state ~/state")
    assert "2022-08-10 12:16:00" in capsys.readouterr().out.partition("not final")[2]


def test_landing_loads_events(result_of, tmp_path):
    write_tables(tmp_path, landing_events=[(3, at(0)), (4, at(1))])
    assert (
        result_of("landing ~/landing --events ~/landing_events.parquet")
        .first()
        .value_sum
        == 7
    )


def test_query_accepts_only_supported_options(streakline, result_of, tmp_path):
    write_tables(tmp_path, trips=TRIPS)
    top_streaks_df = result_of("query top_streaks ~ --gap 10 --count 1")
    assert collect_sorted_rows(top_streaks_df.select("session_duration_minutes")) == [
        (26.0,)
    ]
    with pytest.raises(ValueError, match="does not take delay"):
        streakline("query top_streaks ~ --delay 1")


def test_stream_rejects_unknown_sink(streakline):
    with pytest.raises(ValueError, match="unknown sink"):
        streakline("stream ~/topic --state ~/state --sink printer")


def test_loads_kafka_options_from_json_file(tmp_path):
    options = {"kafka.security.protocol": "SSL"}
    path = tmp_path / "kafka.json"
    path.write_text(json.dumps(options))
    argv = ["check-topic", "kafka://broker:9093/trips", "--kafka-options", str(path)]
    assert build_parser().parse_args(argv).kafka_options == options
