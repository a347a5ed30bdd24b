"""Jobs that archive the trip topic, with or without deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.functions.values import is_blank
from streakline.operators.frames import (
    cache_scope,
    join_null_safe,
    ensure_min_parallelism,
)
from streakline.operators.messages import decode_trips, parse_trip_messages
from streakline.operators.trips import pair_columns
from streakline.schema import DROPOFF, TRIP_COLUMNS, TRIP_SCHEMA
from streakline.sources.topics import Topic
from streakline.storage.tables import AppendTable, BatchId
from streakline.streaming.job import StatefulJob, StreamJob

_STORED_TRIP_SCHEMA = f"msg_offset bigint, {TRIP_SCHEMA}"
_QUARANTINE_SCHEMA = "msg_offset bigint, payload string, reason string"


class IngestJob(StreamJob):
    """Routes each message to the ``trips`` or ``quarantine`` table under ``folder``."""

    def __init__(self, topic: Topic, folder: str, state_dir: str):
        super().__init__(topic.spark, state_dir)
        self.topic = topic
        self.trips = AppendTable(self.spark, f"{folder}/trips", _STORED_TRIP_SCHEMA)
        self.quarantine = AppendTable(
            self.spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA
        )

    def stream(self) -> DataFrame:
        return self.topic.stream().select("msg_offset", "payload")

    def process(self, df: DataFrame, batch: BatchId) -> None:
        is_valid = F.isnotnull(DROPOFF)
        reason = (
            F.when(is_blank("payload"), "blank")
            .when(F.col("is_malformed"), "malformed")
            .otherwise("no_dropoff")
        )
        # Retain the payload only for invalid messages to keep the cache small.
        decoded = parse_trip_messages(ensure_min_parallelism(df, "msg_offset"))
        decoded = decoded.withColumn("payload", F.when(~is_valid, F.col("payload")))
        with cache_scope() as cache:
            valid_df = cache(decoded).where(is_valid)
            invalid_df = decoded.where(~is_valid)
            self.trips.append(valid_df.select("msg_offset", *TRIP_COLUMNS), batch)
            quarantined = invalid_df.select(
                "msg_offset", "payload", reason.alias("reason")
            )
            self.quarantine.append(quarantined, batch)

    def outcomes(self) -> DataFrame:
        """Return one row per message from both tables, with its ``outcome`` and trip or payload."""
        stored = self.trips.read().select(
            "msg_offset",
            F.lit("stored").alias("outcome"),
            F.col(DROPOFF).alias("dropoff_time"),
            *pair_columns(),
        )
        column_mapping = {"reason": "outcome", "payload": "raw_payload"}
        quarantined = self.quarantine.read().withColumnsRenamed(column_mapping)
        return stored.unionByName(quarantined, allowMissingColumns=True)


class DistinctTripsJob(StatefulJob):
    """Deduplicates trips, appending only the first occurrence of each to a table.

    A duplicate can arrive at any time, so the state store retains every trip. ``dropDuplicates``
    would keep an arbitrary row within a batch and shuffle all duplicates to one task; an aggregation
    keeps the lowest offset and combines duplicates before the shuffle. If a later batch has a lower
    offset, which can happen when the source table was written in parallel, the correction is saved
    to a side table and applied by ``read``.
    """

    output_mode = "update"

    def __init__(self, topic: Topic, path: str, state_dir: str):
        super().__init__(topic.spark, state_dir)
        self.topic = topic
        self.table = AppendTable(self.spark, path, _STORED_TRIP_SCHEMA)
        self._lower = AppendTable(
            self.spark, f"{path}/_notes/lower_offsets", _STORED_TRIP_SCHEMA
        )

    def stream(self) -> DataFrame:
        # On a stream, current_timestamp() is the logged batch timestamp, so it identifies the batch.
        batch_time = F.current_timestamp()
        deduplicated = (
            decode_trips(self.topic.stream())
            .where(F.isnotnull(DROPOFF))
            .withColumn("batch_time", batch_time)
            .groupBy(*TRIP_COLUMNS)
            .agg(
                F.min("msg_offset").alias("msg_offset"),
                F.min_by("batch_time", "msg_offset").alias("lowest_seen"),
                F.min("batch_time").alias("first_seen"),
            )
        )
        changed = deduplicated.where(F.col("lowest_seen") == batch_time)
        is_new = (F.col("first_seen") == batch_time).alias("is_new")
        return changed.select("msg_offset", *TRIP_COLUMNS, is_new)

    def process(self, df: DataFrame, batch: BatchId) -> None:
        self.table.append(df.where("is_new").drop("is_new"), batch)
        if not (corrections := df.where("NOT is_new").drop("is_new")).isEmpty():
            self._lower.append(corrections, batch)

    def read(self) -> DataFrame:
        """Return the distinct trips, each with its lowest message offset."""
        corrections = (
            self._lower.read()
            .groupBy(*TRIP_COLUMNS)
            .agg(F.min("msg_offset").alias("lower"))
        )
        joined = join_null_safe(self.table.read(), corrections, TRIP_COLUMNS, "left")
        return joined.select(
            F.least("msg_offset", "lower").alias("msg_offset"), *TRIP_COLUMNS
        )
