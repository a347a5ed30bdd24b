"""Sinks for closed streaks. ``AppendTable`` and ``LandingTable`` also implement ``Sink``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.operators.frames import join_null_safe
from streakline.operators.messages import encode_streaks
from streakline.schema import (
    DURATION,
    PAIR_KEYS,
    STREAK_BOUNDS,
    STREAK_FIELDS,
    STREAK_SUMMARY_COLUMNS,
    to_ddl,
)
from streakline.sources.topics import Topic
from streakline.storage.tables import BatchId, VersionedTable

# The lenient job's streaks may share a start time, but the end time is unique per zone pair.
_STREAK_KEYS = (*PAIR_KEYS, "session_end")


class Sink(Protocol):
    """A destination for micro-batch output."""

    def append(self, df: DataFrame, batch: BatchId) -> None:
        """Write or publish the rows. The same batch may be retried after a failure."""


@dataclass
class TopicSink:
    """Publishes each streak as an unkeyed JSON message, distributed round-robin across writers.

    A batch with more than ``min_writers`` partitions keeps its partition count.
    """

    topic: Topic
    min_writers: int = 8

    def append(self, df: DataFrame, batch: BatchId) -> None:
        num_writers = max(self.min_writers, df.rdd.getNumPartitions())
        # Spark's built-in round robin sorts on the whole row. A sum recomputed after executor loss
        # may differ in its last bit, which would duplicate some streaks and drop others.
        writer_id = (F.monotonically_increasing_id() % num_writers).cast("int")
        assigned = df.sortWithinPartitions(*_STREAK_KEYS).withColumn(
            "writer", writer_id
        )
        self.topic.publish(
            encode_streaks(assigned.repartitionById(num_writers, "writer")), batch
        )


@dataclass
class DatabaseSink:
    """Appends streaks to a table through a Spark data source, JDBC by default.

    The table is created if it does not exist. Each task commits separately, so a failed batch may
    be partially written. To stay idempotent, each write first anti-joins against existing streaks.
    """

    options: Mapping[str, str] = field(repr=False)
    source: str = "jdbc"
    readers: int = 8

    def lookup_options(self, min_zone: int, max_zone: int) -> dict[str, str]:
        """Return read options that partition the lookup by pickup zone across ``readers`` tasks."""
        return {
            "preferTimestampNTZ": "true",
            "partitionColumn": "pu_location",
            "lowerBound": str(min_zone),
            "upperBound": str(max_zone + 1),
            "numPartitions": str(self.readers),
            **self.options,
        }

    def append(self, df: DataFrame, batch: BatchId) -> None:
        df.limit(0).write.save(format=self.source, mode="ignore", **self.options)
        end = F.col("session_end")
        zone = F.zeroifnull("pu_location")
        bounds = df.select(F.min(end), F.max(end), F.min(zone), F.max(zone))
        min_end, max_end, *zone_bounds = bounds.first()
        if min_end is None:
            return
        table = df.sparkSession.read.load(
            format=self.source, **self.lookup_options(*zone_bounds)
        )
        existing = table.where(
            end.between(
                clock.timestamp_literal(min_end), clock.timestamp_literal(max_end)
            )
        )
        new_streaks = join_null_safe(
            df, existing.select(*_STREAK_KEYS), _STREAK_KEYS, "left_anti"
        )
        new_streaks.write.save(format=self.source, mode="append", **self.options)


class Leaderboard:
    """A table with one row per zone pair: its longest streak so far and its streak count."""

    def __init__(self, spark: SparkSession, path: str):
        fields = {name: STREAK_FIELDS[name] for name in STREAK_SUMMARY_COLUMNS}
        self.table = VersionedTable(
            spark, path, to_ddl({**fields, "streak_count": "bigint"})
        )

    def append(self, df: DataFrame, batch: BatchId) -> None:
        updates = df.select(*STREAK_SUMMARY_COLUMNS, F.lit(1).alias("streak_count"))
        self.table.replace(_merge_leaderboard(self.table.read(), updates), batch)

    def read(self) -> DataFrame:
        """Return the current leaderboard."""
        return self.table.read()


def _merge_leaderboard(existing: DataFrame, updates: DataFrame) -> DataFrame:
    detail_cols = (*STREAK_BOUNDS, "trip_count")
    longest_then_earliest = F.min(F.struct(-F.col(DURATION), *detail_cols))
    return (
        existing.unionByName(updates)
        .groupBy(*PAIR_KEYS)
        .agg(
            longest_then_earliest.alias("best"),
            F.sum("streak_count").alias("streak_count"),
        )
        .select(*PAIR_KEYS, *(f"best.{name}" for name in detail_cols), "streak_count")
    )
