"""Register the trip topic as a streaming view and run streaming SQL queries on it."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streakline.functions import clock
from streakline.operators.lateness import delay_millis
from streakline.operators.messages import decode_trips
from streakline.schema import DEFAULT_DELAY, DROPOFF, PICKUP, TRIP_COLUMNS, TRIP_SCHEMA
from streakline.sources.topics import Topic
from streakline.storage.tables import AppendTable, BatchId, VersionedTable
from streakline.streaming.job import StatefulJob, with_settings

log = logging.getLogger(__name__)

DEFAULT_VIEW = "trip_stream"

_UTC_SESSION_CONF = {"spark.sql.session.timeZone": "UTC"}


def log_job_start(topic: Topic, delay: timedelta, gap: timedelta) -> None:
    """Log a streak job's topic, watermark delay, session gap and source schema."""
    log.info("reading %s with delay %s and gap %s", topic, delay, gap)
    log.info("source schema: %s", TRIP_SCHEMA)


def register_trip_stream(
    topic: Topic, view: str = DEFAULT_VIEW, delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Register the topic's trips as a streaming ``view`` with the drop-off as event time.

    Spark supports watermarks only on timezone-aware timestamps, so the view interprets the
    wall-clock pickup and drop-off times as UTC.
    """
    utc_times = {
        name: F.timestamp_millis(clock.epoch_ms(name)) for name in (PICKUP, DROPOFF)
    }
    trips = decode_trips(topic.stream()).select(*TRIP_COLUMNS).withColumns(utc_times)
    watermarked = trips.withWatermark(DROPOFF, f"{delay_millis(delay)} milliseconds")
    watermarked.createOrReplaceTempView(view)
    log.info("table %s reads %s with delay %s on %s", view, topic, delay, DROPOFF)
    log.info(
        "schema of %s: %s",
        view,
        ", ".join(f"{name} {dtype}" for name, dtype in trips.dtypes),
    )
    return topic.spark.table(view)


class StatementJob(StatefulJob):
    """Runs a SQL ``statement`` on the trip stream and writes the result to a ``table`` at ``path``.

    In ``complete`` mode (running totals), each batch overwrites the table and no late trips are
    dropped. In ``append`` mode (filters and finalized windows), each batch is appended. The
    statement runs in UTC, so timestamps in the query and its result are wall-clock times.
    """

    def __init__(
        self,
        topic: Topic,
        statement: str,
        path: str,
        state_dir: str,
        view: str = DEFAULT_VIEW,
        delay: timedelta = DEFAULT_DELAY,
        mode: str = "complete",
    ):
        super().__init__(topic.spark, state_dir)
        self.output_mode = mode
        register_trip_stream(topic, view, delay)
        with with_settings(self.spark, _UTC_SESSION_CONF):
            self._result = self.spark.sql(statement)
        table_type = {"complete": VersionedTable, "append": AppendTable}[mode]
        schema = _to_timestamp_ntz(self._result).schema.toNullable().toDDL()
        self.table = table_type(self.spark, path, schema)

    def stream(self) -> DataFrame:
        return self._result

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        with with_settings(self.spark, _UTC_SESSION_CONF):
            return super().start(every)

    def process(self, df: DataFrame, batch: BatchId) -> None:
        write = (
            self.table.replace if self.output_mode == "complete" else self.table.append
        )
        write(_to_timestamp_ntz(df), batch)


def _to_timestamp_ntz(df: DataFrame) -> DataFrame:
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {name: clock.to_utc_ntz(f"`{name}`") for name in timestamp_cols}
    )
