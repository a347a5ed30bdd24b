"""Tumbling and sliding window aggregations, the fixed-length counterpart to streaks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.operators.streaks import to_trip_spans
from streakline.operators.trips import join_zone_lookup
from streakline.schema import DROPOFF, PAIR_KEYS
from streakline.storage.keyed_table import KeyedTable
from streakline.storage.tables import BatchId
from streakline.streaming.job import StatefulJob

DISTRICT_KEYS = ("do_district",)
ARRIVAL_COLUMNS = (DROPOFF, "dolocationid", "passenger_count")


class WindowTableJob(StatefulJob):
    """Upserts a streaming aggregation into a table keyed by ``window_start`` and ``keys``.

    There is no watermark, so a trip updates its window however late it arrives. Spark emits only
    the rows that a batch changed, and only those are written.
    """

    output_mode = "update"

    def __init__(
        self, totals: DataFrame, keys: Sequence[str], path: str, state_dir: str
    ):
        super().__init__(totals.sparkSession, state_dir)
        self.totals = totals
        schema = totals.schema.toNullable().toDDL()
        week = clock.week_start("window_start")
        self.table = KeyedTable(self.spark, path, schema, ["window_start", *keys], week)

    def stream(self) -> DataFrame:
        return self.totals

    def process(self, df: DataFrame, batch: BatchId) -> None:
        self.table.revise(df, batch)


def compute_pair_totals(
    trips: DataFrame, duration: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Aggregate trips, passengers, distance and tips per zone pair in tumbling drop-off windows."""
    return _aggregate_by_window(
        to_trip_spans(trips),
        PAIR_KEYS,
        duration,
        slide=duration,
        trip_count=F.sum("trip_count"),
        total_passengers=F.sum("passengers"),
        total_distance=F.sum("total_distance"),
        total_tips=F.sum("total_tips"),
        avg_tip=F.avg("total_tips"),
    )


def compute_district_arrivals(
    trips: DataFrame,
    zones: DataFrame,
    duration: timedelta = timedelta(minutes=15),
    slide: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Count arrivals and passengers per district in sliding windows. Needs ``ARRIVAL_COLUMNS``."""
    arrivals = trips.where(F.isnotnull(DROPOFF)).withColumn(
        "first_ms", clock.epoch_ms(DROPOFF)
    )
    return _aggregate_by_window(
        join_zone_lookup(arrivals, zones, "dolocationid", do_district="district"),
        DISTRICT_KEYS,
        duration,
        slide,
        arrival_count=F.count("*"),
        total_passengers=F.sum("passenger_count"),
    )


def _aggregate_by_window(
    spans: DataFrame,
    keys: Sequence[str],
    duration: timedelta,
    slide: timedelta,
    **measures: Column,
) -> DataFrame:
    intervals = (
        f"{clock.to_millis(interval)} milliseconds" for interval in (duration, slide)
    )
    grouped = spans.groupBy(*keys, F.window(F.timestamp_millis("first_ms"), *intervals))
    totals = grouped.agg(*(measure.alias(name) for name, measure in measures.items()))
    return totals.select(
        *keys,
        clock.from_epoch_ms(F.unix_millis("window.start")).alias("window_start"),
        clock.from_epoch_ms(F.unix_millis("window.end")).alias("window_end"),
        *measures,
    )
