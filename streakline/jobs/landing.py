"""Create and smoke-test the landing table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.schema import LANDING_SCHEMA
from streakline.storage.tables import BatchId, LandingTable

log = logging.getLogger(__name__)

EVENTS_TABLE = "processed_events"

_LOG_SAMPLE_ROWS = 5


def set_up_landing_zone(
    spark: SparkSession, parent_dir: str, events: DataFrame | None = None
) -> LandingTable:
    """Drop and recreate the two-column landing table under ``parent_dir``; load any ``events``."""
    table = LandingTable.recreate(spark, EVENTS_TABLE, parent_dir, LANDING_SCHEMA)
    _log_first_rows(table)
    if events is not None:
        table.append(events.to(table.read().schema), BatchId.unique())
        _log_first_rows(table)
    return table


def summarize_events_by_day(table: LandingTable) -> DataFrame:
    """Aggregate the landing table by event date."""
    by_date = table.read().groupBy(clock.date_of("event_timestamp").alias("event_date"))
    return by_date.agg(
        F.count("*").alias("row_count"),
        F.count("test_data").alias("value_count"),
        F.sum("test_data").alias("value_sum"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )


def _log_first_rows(table: LandingTable) -> None:
    rows = table.read().select(F.to_json(F.struct("*"))).take(_LOG_SAMPLE_ROWS)
    log.info(
        "%s begins with %d rows %s",
        table.name,
        len(rows),
        " ".join(row[0] for row in rows),
    )
