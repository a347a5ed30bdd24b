"""Argument definitions for the CLI subcommands."""

import json
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

from streakline.catalog import QUERIES
from streakline.cli import commands
from streakline.schema import DEFAULT_DELAY, DEFAULT_GAP
from streakline.streaming.alerts import DEFAULT_ALERT_AFTER
from streakline.streaming.source import DEFAULT_VIEW

AddCommand = Callable[..., ArgumentParser]

_TOPIC_HELP = "a folder, or kafka://host:port/name"
_SINK_HELP = (
    "console (the default), text:PATH, table:PATH, landing:NAME=PATH, leaderboard:PATH,"
    " topic:TOPIC or a JDBC URL"
)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``command`` to its handler function."""
    parser = ArgumentParser(
        prog="streakline", description="Unbroken streaks of taxi trips."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: commands.Command,
        *argument_adders: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for add_arguments in argument_adders:
            add_arguments(sub)
        return sub

    _add_file_commands(add_command)
    _add_stream_commands(add_command)
    _add_table_commands(add_command)
    _add_query_command(add_command)
    return parser


def _add_file_commands(add_command: AddCommand) -> None:
    add_command("explore", commands.explore_files, _add_files_argument, _result)

    sub = add_command(
        "publish",
        commands.publish_files,
        _add_files_argument,
        _add_problems_argument,
        _add_kafka_arguments,
    )
    sub.add_argument("--topic", required=True, help=_TOPIC_HELP)
    sub.add_argument(
        "--in-event-order", action="store_true", help="send in drop-off order"
    )

    sub = add_command(
        "watch", commands.watch_folder, _every, _add_kafka_arguments, _result
    )
    sub.add_argument("folder", help="where the files are delivered")
    sub.add_argument("--topic", required=True, help=_TOPIC_HELP)
    sub.add_argument(
        "--state", required=True, metavar="FOLDER", help="for the record of files"
    )

    sub = add_command(
        "load", commands.load_files, _add_files_argument, _add_problems_argument
    )
    sub.add_argument("--table", required=True, metavar="PATH", help="the trip table")

    sub = add_command(
        "chain", commands.run_chain, _add_files_argument, _add_gap_argument, _result
    )
    sub.add_argument(
        "--work-dir", required=True, metavar="FOLDER", help="for topic and tables"
    )


def _add_stream_commands(add_command: AddCommand) -> None:
    add_command("check-topic", commands.check_topic, _add_kafka_arguments).add_argument(
        "topic", help=_TOPIC_HELP
    )

    sub = add_command(
        "stream",
        commands.stream_streaks,
        _add_source_arguments,
        _every,
        _add_sink_arguments,
        _add_gap_argument,
        _add_delay_argument,
    )
    sub.add_argument(
        "--mode",
        choices=commands.STREAK_JOBS,
        default="exact",
        help="exact drops every late trip, lenient keeps those whose streak is still open,"
        " and live suits a topic with many partitions",
    )

    add_command(
        "replay",
        commands.replay_topic,
        _add_source_arguments,
        _add_sink_arguments,
        _add_gap_argument,
    )

    sub = add_command(
        "alert",
        commands.raise_alerts,
        _add_source_arguments,
        _every,
        _add_gap_argument,
        _add_delay_argument,
    )
    sub.add_argument(
        "--after",
        type=minutes,
        default=DEFAULT_ALERT_AFTER,
        metavar="MINUTES",
        help="default 15",
    )
    sub.add_argument(
        "--table", metavar="PATH", help="store the alerts instead of printing them"
    )

    sub = add_command(
        "sql",
        commands.run_statement,
        _add_source_arguments,
        _every,
        _add_delay_argument,
        _result,
    )
    sub.add_argument("statement", help="a query on the streaming table")
    sub.add_argument(
        "--view", default=DEFAULT_VIEW, help=f"its name; default {DEFAULT_VIEW}"
    )
    sub.add_argument(
        "--table", required=True, metavar="PATH", help="where the result is kept"
    )
    help_text = (
        "complete for running totals (the default), append for filters and windows"
    )
    sub.add_argument(
        "--mode", choices=["complete", "append"], default="complete", help=help_text
    )

    sub = add_command("ingest", commands.ingest_topic, _add_source_arguments, _every)
    sub.add_argument("folder", help="where the tables go")
    sub.add_argument(
        "--distinct", action="store_true", help="keep only each trip's first copy"
    )

    sub = add_command(
        "monitor",
        commands.monitor_topic,
        _add_source_arguments,
        _every,
        _add_delay_argument,
        _result,
    )
    sub.add_argument(
        "--hot-pairs", action="store_true", help="track the busiest zone pairs"
    )

    sub = add_command(
        "windows", commands.total_windows, _add_source_arguments, _every, _result
    )
    sub.add_argument(
        "--table", required=True, metavar="PATH", help="the table to keep current"
    )
    sub.add_argument(
        "--zones", metavar="PATH", help="zone lookup; gives arrivals per district"
    )


def _add_table_commands(add_command: AddCommand) -> None:
    sub = add_command("landing", commands.set_up_landing, _result)
    sub.add_argument("folder", help="where the table keeps its files")
    sub.add_argument("--events", metavar="PATH", help="Parquet table of events to load")

    sub = add_command(
        "extend",
        commands.extend_streaks,
        _add_trips_and_store_arguments,
        _add_gap_argument,
        _result,
    )
    sub.add_argument(
        "--run", type=int, required=True, metavar="N", help="applied only once"
    )
    sub.add_argument(
        "--start", type=datetime.fromisoformat, metavar="TIME", help="included"
    )
    sub.add_argument(
        "--end", type=datetime.fromisoformat, metavar="TIME", help="excluded"
    )

    add_command(
        "merge-late",
        commands.merge_late_trips,
        _add_trips_and_store_arguments,
        _add_gap_argument,
        _result,
    )

    sub = add_command(
        "withdraw",
        commands.withdraw_trips,
        _add_trips_and_store_arguments,
        _add_gap_argument,
        _result,
    )
    sub.add_argument(
        "--where", required=True, metavar="SQL", help="which of the trips to withdraw"
    )

    sub = add_command("rank", commands.rank_streaks, _result)
    sub.add_argument("table", help="a Parquet table with the ten streak columns")
    scope = sub.add_mutually_exclusive_group()
    scope.add_argument(
        "--top", type=int, metavar="N", help="only the N longest streaks"
    )
    scope.add_argument(
        "--pairs", action="store_true", help="rank zone pairs instead of streaks"
    )
    scope.add_argument(
        "--sql", help="a query on the ranking, which is the view longest_streaks"
    )


def _add_query_command(add_command: AddCommand) -> None:
    sub = add_command(
        "query", commands.run_query, _add_gap_argument, _add_delay_argument, _result
    )
    sub.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    sub.add_argument("data_dir", help="the folder that holds the Parquet tables")
    sub.add_argument(
        "--count", type=int, metavar="N", help="places in a leaderboard or preview"
    )
    sub.add_argument(
        "--start", type=datetime.fromisoformat, metavar="TIME", help="train from"
    )
    sub.add_argument(
        "--cutoff", type=datetime.fromisoformat, metavar="TIME", help="train until"
    )
    sub.add_argument(
        "--work-dir", metavar="FOLDER", help="keep the query's tables and state here"
    )
    sub.set_defaults(**dict.fromkeys(commands.QUERY_SETTINGS))
    sub.formatter_class = RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )


def minutes(text: str) -> timedelta:
    """Parse a duration given in minutes."""
    return timedelta(minutes=float(text))


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def options_file(path: str) -> dict[str, str]:
    """Load options from a JSON file, which keeps passwords off the command line."""
    return json.loads(Path(path).read_text())


def _add_files_argument(sub: ArgumentParser) -> None:
    sub.add_argument(
        "files", nargs="+", help="CSV files, gzip or plain; folders and patterns too"
    )


def _add_problems_argument(sub: ArgumentParser) -> None:
    help_text = "new table for unusable files and lines; by default in _problems beside the output"
    sub.add_argument("--problems", metavar="PATH", help=help_text)


def _add_trips_and_store_arguments(sub: ArgumentParser) -> None:
    sub.add_argument("trips", help="a Parquet table of trips")
    sub.add_argument(
        "--store", required=True, metavar="PATH", help="the streak table to update"
    )


def _add_gap_argument(sub: ArgumentParser) -> None:
    help_text = "the longest wait within a streak; default 5"
    sub.add_argument(
        "--gap", type=minutes, default=DEFAULT_GAP, metavar="MINUTES", help=help_text
    )


def _add_delay_argument(sub: ArgumentParser) -> None:
    help_text = "how far a trip may lag before it is late; default 5"
    sub.add_argument(
        "--delay",
        type=seconds,
        default=DEFAULT_DELAY,
        metavar="SECONDS",
        help=help_text,
    )


def _add_source_arguments(sub: ArgumentParser) -> None:
    sub.add_argument("topic", help=_TOPIC_HELP)
    sub.add_argument(
        "--state", required=True, metavar="FOLDER", help="for position and state"
    )
    sub.add_argument(
        "--batch-limit", type=int, metavar="N", help="files or messages per batch"
    )
    _add_kafka_arguments(sub)


def _add_kafka_arguments(sub: ArgumentParser) -> None:
    help_text = "JSON file with connector options such as kafka.group.id or kafka.security.protocol"
    sub.add_argument(
        "--kafka-options", type=options_file, metavar="FILE", help=help_text
    )


def _every(sub: ArgumentParser) -> None:
    help_text = "run until stopped, at this interval, instead of catching up once"
    sub.add_argument("--every", type=seconds, metavar="SECONDS", help=help_text)


def _add_sink_arguments(sub: ArgumentParser) -> None:
    sub.add_argument("--sink", default="console", help=_SINK_HELP)
    help_text = "JSON file with JDBC options such as dbtable, user and password"
    sub.add_argument(
        "--jdbc-options", type=options_file, default={}, metavar="FILE", help=help_text
    )


def _result(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--output", metavar="PATH", help="write the whole result as a new table"
    )
    sub.add_argument(
        "--rows", type=int, default=20, help="rows to show otherwise; default 20"
    )
