"""CLI subcommand handlers. Each handler's docstring is used as its help text."""

import inspect
import logging
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streakline.catalog import QUERIES
from streakline.jobs import chain, explore, landing, load, publish, upkeep
from streakline.operators.messages import decode_trips
from streakline.operators.ranking import longest, rank_pairs
from streakline.plans.rankings import register_ranking
from streakline.schema import PAIR_KEYS, STREAK_SCHEMA
from streakline.sources.topics import Topic, open_topic
from streakline.sources.trip_files import TripFiles
from streakline.storage.tables import AppendTable, BatchId, LandingTable
from streakline.streaming import windows
from streakline.streaming.alerts import ALERT_SCHEMA, AlertJob
from streakline.streaming.console import ConsoleSink, TextFileSink
from streakline.streaming.ingest import DistinctTripsJob, IngestJob
from streakline.streaming.live import LiveStreakJob
from streakline.streaming.monitors import HotPairsJob, MetricsJob
from streakline.streaming.replay import ReplayJob
from streakline.streaming.sinks import DatabaseSink, Leaderboard, Sink, TopicSink
from streakline.streaming.source import StatementJob
from streakline.streaming.streaks import LenientStreakJob, StreakJob
from streakline.streaming.watch import WatchJob

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

STREAK_JOBS = {"exact": StreakJob, "lenient": LenientStreakJob, "live": LiveStreakJob}
QUERY_SETTINGS = ("gap", "delay", "count", "start", "cutoff", "work_dir")


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command and write or display its result, if any."""
    result = args.command(spark, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    query = QUERIES[args.name]
    options = {
        name: vars(args)[name]
        for name in QUERY_SETTINGS
        if vars(args)[name] is not None
    }
    if unsupported := sorted(
        options.keys() - inspect.signature(query).parameters.keys()
    ):
        raise ValueError(f"{args.name} does not take {', '.join(unsupported)}")
    return query(spark, args.data_dir, **options)


def explore_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile trip files: row counts, columns, sample trips and statistics."""
    return explore.explore(TripFiles.open(spark, args.files))


def check_topic(spark: SparkSession, args: Namespace) -> None:
    """Send a probe message to a topic."""
    delivery_report = publish.check_topic(_open_target_topic(spark, args))
    log.info("%s confirmed the probe: %s", args.topic, delivery_report)


def publish_files(spark: SparkSession, args: Namespace) -> None:
    """Publish all trips in the files to a topic."""
    job = (
        publish.publish_files_in_event_order
        if args.in_event_order
        else publish.publish_files
    )
    job(
        TripFiles.open(spark, args.files),
        _open_target_topic(spark, args),
        args.problems,
    )


def watch_folder(spark: SparkSession, args: Namespace) -> DataFrame:
    """Watch a directory and publish each new trip file to a topic once."""
    job = WatchJob(args.folder, _open_target_topic(spark, args), args.state)
    job.run(args.every)
    return job.handled.read()


def load_files(spark: SparkSession, args: Namespace) -> None:
    """Load trip files into a date-partitioned table, replacing earlier loads of the same files."""
    table = load.open_trip_table(spark, args.table)
    load.load_files(TripFiles.open(spark, args.files), table, args.problems)


def run_chain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full pipeline: trip files to topic, landing table and ranked zone pairs."""
    ranked = chain.run_pipeline(
        TripFiles.open(spark, args.files), args.work_dir, args.gap
    )
    return ranked.orderBy("pair_rank")


def set_up_landing(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop and recreate the landing table for test events, and aggregate it by day."""
    events = spark.read.parquet(args.events) if args.events else None
    return landing.summarize_events_by_day(
        landing.set_up_landing_zone(spark, args.folder, events)
    )


def extend_streaks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge one period's trips into a stored streak table."""
    store = upkeep.open_streak_store(spark, args.store, args.gap)
    upkeep.add_period(
        store, spark.read.parquet(args.trips), args.run, args.start, args.end
    )
    return store.read()


def merge_late_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge late-arriving trips into a stored streak table."""
    store = upkeep.open_streak_store(spark, args.store, args.gap)
    upkeep.merge_deliveries(store, spark.read.parquet(args.trips))
    return store.read()


def withdraw_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retract trips from a stored streak table."""
    store = upkeep.open_streak_store(spark, args.store, args.gap)
    upkeep.retract_trips(store, spark.read.parquet(args.trips), args.where)
    return store.read("revised_from")


def rank_streaks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank the streaks in a stored table."""
    streaks = spark.read.schema(STREAK_SCHEMA).parquet(
        args.table, recursiveFileLookup=True
    )
    if args.pairs:
        return rank_pairs(streaks).orderBy("pair_rank")
    if args.top:
        return longest(streaks.drop("avg_tip"), args.top)
    ranking = register_ranking(streaks)
    return spark.sql(args.sql) if args.sql else ranking.orderBy("streak_rank")


def stream_streaks(spark: SparkSession, args: Namespace) -> None:
    """Sessionize the trips on a topic into streaks, emitting each when it closes."""
    topic = _open_source_topic(spark, args)
    sink = _create_sink(spark, args)
    STREAK_JOBS[args.mode](topic, sink, args.state, args.gap, args.delay).run(
        args.every
    )


def replay_topic(spark: SparkSession, args: Namespace) -> None:
    """Replay the entire topic to rebuild all streaks, including late trips, then exit."""
    ReplayJob(
        _open_source_topic(spark, args), _create_sink(spark, args), args.state, args.gap
    ).run()


def raise_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert for each streak that reaches a duration threshold."""
    sink = AppendTable(spark, args.table, ALERT_SCHEMA) if args.table else ConsoleSink()
    job = AlertJob(
        _open_source_topic(spark, args),
        sink,
        args.state,
        args.gap,
        args.delay,
        args.after,
    )
    job.run(args.every)
    if not (pending := job.pending_alerts()).isEmpty():
        print("Due, but not final until the watermark has passed them:")
        ConsoleSink().append(pending, BatchId.unique())


def run_statement(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register a topic as a streaming table, run a SQL statement on it and store the result."""
    topic = _open_source_topic(spark, args)
    settings = (args.view, args.delay, args.mode)
    job = StatementJob(topic, args.statement, args.table, args.state, *settings)
    job.run(args.every)
    return job.table.read()


def ingest_topic(spark: SparkSession, args: Namespace) -> None:
    """Ingest a topic into a trip table and a quarantine table."""
    job_class = DistinctTripsJob if args.distinct else IngestJob
    job_class(_open_source_topic(spark, args), args.folder, args.state).run(args.every)


def monitor_topic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain hourly metrics for a topic, or track its hot zone pairs."""
    topic = _open_source_topic(spark, args)
    if args.hot_pairs:
        job = HotPairsJob(topic, args.state)
    else:
        job = MetricsJob(topic, args.state, args.delay)
    job.run(args.every)
    return job.read()


def total_windows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a table of hourly totals per zone pair, or of recent arrivals per district."""
    messages = _open_source_topic(spark, args).stream()
    if args.zones:
        trips = decode_trips(messages, windows.ARRIVAL_COLUMNS)
        totals = windows.compute_district_arrivals(
            trips, spark.read.parquet(args.zones)
        )
        job = windows.WindowTableJob(
            totals, windows.DISTRICT_KEYS, args.table, args.state
        )
    else:
        totals = windows.compute_pair_totals(decode_trips(messages))
        job = windows.WindowTableJob(totals, PAIR_KEYS, args.table, args.state)
    job.run(args.every)
    return job.table.read()


def _open_source_topic(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.topic, args.batch_limit, args.kafka_options)


def _open_target_topic(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.topic, kafka_options=args.kafka_options)


def _create_sink(spark: SparkSession, args: Namespace) -> Sink:
    match args.sink.split(":", 1):
        case ["console"]:
            return ConsoleSink()
        case ["text", path]:
            return TextFileSink(spark, path, STREAK_SCHEMA)
        case ["table", path]:
            return AppendTable(spark, path, STREAK_SCHEMA)
        case ["landing", target] if "=" in target:
            name, path = target.split("=", 1)
            return LandingTable(spark, name, path, STREAK_SCHEMA)
        case ["leaderboard", path]:
            return Leaderboard(spark, path)
        case ["topic", topic]:
            return TopicSink(open_topic(spark, topic, kafka_options=args.kafka_options))
        case ["jdbc", _]:
            return DatabaseSink(
                {"url": args.sink, "dbtable": "streaks"} | args.jdbc_options
            )
    raise ValueError(f"unknown sink {args.sink}")
