"""Message topics: ordered logs of ``msg_offset``, ``appended_at`` and a text ``payload``.

Topics are backed by Kafka or by a folder, and jobs use both through the same interface.
"""

import math
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import constant_array
from streakline.operators.frames import ensure_min_parallelism
from streakline.schema import MESSAGE_SCHEMA
from streakline.sources.tables import (
    batch_bytes,
    stream_file_listing,
    stream_parquet,
    table_path,
)
from streakline.storage.folders import Folder, literal_pattern
from streakline.storage.tables import BatchId

# Pass-through hook that observes messages in the same tasks that send them.
MessageObserver = Callable[[DataFrame], DataFrame]
# Takes candidate boundary offsets and returns the offsets at which to split a micro-batch.
BoundaryResolver = Callable[[list[int]], list[int]]

# Producer settings: 16 KB batches, 5 ms linger time, gzip compression.
_PRODUCER_OPTIONS = {
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "5",
    "kafka.compression.type": "gzip",
}
_BATCH_MESSAGES_PER_CORE = 2_000_000
_MESSAGES_PER_STRETCH = 2_000_000
_OFFSETS_PER_PARTITION = 2**48

FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


class DeliveryReport(NamedTuple):
    """Acknowledged message count and last offset. Kafka does not report offsets back to Spark."""

    messages: int
    last_offset: int | None = None


def _identity(messages: DataFrame) -> DataFrame:
    return messages


def _compute_batch_boundaries(messages: DataFrame, num_batches: int) -> list[int]:
    """Return the start offsets of roughly equal-sized batches, excluding the first batch."""
    if num_batches < 2:
        return []
    quantiles = constant_array(
        (i / num_batches for i in range(1, num_batches + 1)), "double"
    )
    (last_offsets,) = messages.select(
        F.percentile_approx("msg_offset", quantiles, 100 * num_batches)
    ).first()
    return [offset + 1 for offset in sorted(set(last_offsets or []))[:-1]]


@dataclass
class FolderTopic:
    """A topic stored as compressed Parquet files, with one *segment* folder per append.

    Segments are committed atomically. Any Parquet table of messages can also be read as a topic,
    regardless of how its offsets are distributed across files. A batch holds about as many messages
    as ``files_per_batch`` files do, or about 256 MB per core by default.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    compression: str = "gzip"

    def __str__(self) -> str:
        return self.path

    def create(self) -> Folder:
        """Create the topic's folder if it does not exist."""
        return Folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all stored messages with enough partitions to decode them in parallel."""
        return ensure_min_parallelism(self._scan(self.path), "msg_offset")

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""
        return stream_parquet(
            self.spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )

    def backlogs(self) -> DataFrame:
        """Return a stream for ``in_offset_order`` in which each micro-batch lists all new files."""
        return stream_file_listing(self.spark, self.path)

    def in_offset_order(
        self, backlog: DataFrame, resolve_boundaries: BoundaryResolver
    ) -> Iterator[DataFrame]:
        """Yield the messages of a backlog in bounded batches of consecutive offsets.

        Collects one row per file to the driver, no more than the file listing Spark already holds.
        """
        file_sizes = dict(backlog.collect())
        if not file_sizes:
            return
        messages = self._scan(*map(literal_pattern, file_sizes))
        batches_by_size = sum(file_sizes.values()) / batch_bytes(self.spark)
        num_batches = math.ceil(
            len(file_sizes) / self.files_per_batch
            if self.files_per_batch
            else batches_by_size
        )
        if not (
            boundaries := resolve_boundaries(
                _compute_batch_boundaries(messages, num_batches)
            )
        ):
            yield messages
            return
        offset = F.col("msg_offset")
        offset_ranges = (
            messages.groupBy("_metadata.file_path")
            .agg(F.min(offset), F.max(offset))
            .collect()
        )
        for start, end in pairwise([-(2**63), *boundaries, 2**63]):
            paths = [
                unquote(path)
                for path, low, high in offset_ranges
                if low < end and high >= start
            ]
            yield self._scan(*map(literal_pattern, paths)).where(
                offset.between(start, end - 1)
            )

    def publish(
        self,
        df: DataFrame,
        batch_id: BatchId,
        order_col: str | None = None,
        observer: MessageObserver = _identity,
    ) -> DeliveryReport:
        """Append the ``payload`` of every row exactly once, creating the topic if needed.

        ``order_col`` names a column of unique, zero-based sequence numbers that orders the messages.
        """
        relative_offset = (
            F.col(order_col).cast("bigint")
            if order_col
            else F.monotonically_increasing_id()
        )
        messages = df.select(
            (relative_offset + self._next_offset()).alias("msg_offset"),
            clock.to_utc_ntz(F.current_timestamp()).alias("appended_at"),
            "payload",
        )
        if order_col:
            return self.append(messages, batch_id, observer)
        return self._add_segment(observer(messages), batch_id)

    def append(
        self,
        messages: DataFrame,
        batch_id: BatchId,
        observer: MessageObserver = _identity,
    ) -> DeliveryReport:
        """Append messages with preassigned offsets, which must exceed those already in the topic.

        File modification times follow offset order, so even a plain file stream replays in order.
        """
        return self._add_segment(
            observer(messages.orderBy("msg_offset")), batch_id, is_dated=True
        )

    def _add_segment(
        self, messages: DataFrame, batch_id: BatchId, is_dated: bool = False
    ) -> DeliveryReport:
        folder = self.create()
        if folder.names(f"segment_*_of_{batch_id}"):
            return DeliveryReport(0)
        staging_name = folder.new_draft()
        observation = Observation()
        start_ms = time.time_ns() // 1_000_000
        observed_df = messages.observe(
            observation,
            F.count("*").alias("messages"),
            F.max("msg_offset").alias("last_offset"),
        )
        writer = observed_df.write.options(
            compression=self.compression, **FAST_GZIP_OPTIONS
        )
        writer.parquet(folder.child(staging_name))
        if is_dated:
            folder.stamp_in_order(staging_name, start_ms)
        last_segment = folder.last_name("segment_*")
        segment_number = int(last_segment.split("_")[1]) + 1 if last_segment else 0
        folder.commit(staging_name, f"segment_{segment_number:012d}_of_{batch_id}")
        return DeliveryReport(**observation.get)

    def _next_offset(self) -> int:
        folder = self.create()
        last_segment = folder.last_name("segment_*")
        # Fall back to a full topic scan only if the last segment is empty.
        for path in [folder.child(last_segment), self.path] if last_segment else []:
            (last_offset,) = self._scan(path).select(F.max("msg_offset")).first()
            if last_offset is not None:
                return last_offset + 1
        return 0

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )


@dataclass
class KafkaTopic:
    """A Kafka topic. The ``spark-sql-kafka-0-10`` package must be on the classpath.

    The brokers create the topic on the first send if topic auto-creation is enabled.
    ``options`` are extra connector options, such as ``kafka.group.id`` or security settings.
    Ordered messages are distributed round-robin across the topic's first ``partitions`` partitions.
    """

    spark: SparkSession
    servers: str
    name: str
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = 1

    def __str__(self) -> str:
        return f"kafka://{self.servers}/{self.name}"

    def read_options(self) -> dict[str, str]:
        """Return connector options to read from the earliest offset, splitting partitions across tasks."""
        cores = self.spark.sparkContext.defaultParallelism
        batch_limit = self.messages_per_batch or cores * _BATCH_MESSAGES_PER_CORE
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(batch_limit),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return connector options for publishing."""
        target = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return {**target, **_PRODUCER_OPTIONS, **self.options}

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to the message schema, giving each partition its own offset range."""
        offset = F.col("partition") * _OFFSETS_PER_PARTITION + F.col("offset")
        return records.select(
            offset.alias("msg_offset"),
            clock.to_utc_ntz("timestamp").alias("appended_at"),
            F.col("value").cast("string").alias("payload"),
        )

    def read(self) -> DataFrame:
        """Read all stored messages."""
        return self.as_messages(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""
        return self.as_messages(
            self.spark.readStream.load(format="kafka", **self.read_options())
        )

    def backlogs(self) -> DataFrame:
        """Stream messages, failing on any outside partition 0, since Kafka only orders per partition."""
        offset = F.col("msg_offset")
        multi_partition_error = F.raise_error(
            "this job needs a topic with a single partition"
        )
        validated_offset = F.when(offset < _OFFSETS_PER_PARTITION, offset).otherwise(
            multi_partition_error
        )
        return self.stream().withColumn("msg_offset", validated_offset)

    def in_offset_order(
        self, backlog: DataFrame, resolve_boundaries: BoundaryResolver
    ) -> Iterator[DataFrame]:
        """Yield the backlog unchanged, since the connector has already bounded it by offset."""
        yield backlog

    def publish(
        self,
        df: DataFrame,
        batch_id: BatchId,
        order_col: str | None = None,
        observer: MessageObserver = _identity,
    ) -> DeliveryReport:
        """Send each row's ``payload`` without a key. Not idempotent: a repeated ``batch_id`` is resent.

        With ``order_col``, partitions are written in parallel, each in order. Preserving that order
        allows only one producer per partition at a time, so large inputs are sent in sequential chunks.
        """
        if not order_col:
            return DeliveryReport(self._send(observer(df.select("payload"))))
        position = F.col(order_col)
        chunk_size = self.partitions * _MESSAGES_PER_STRETCH
        assigned_df = df.withColumn(
            "partition", (position % self.partitions).cast("int")
        )
        (max_position,) = df.select(F.max(position)).first()
        sent_count = 0
        for start in range(0, (max_position or 0) + 1, chunk_size):
            chunk_df = assigned_df.where(
                position.between(start, start + chunk_size - 1)
            )
            repartitioned_df = chunk_df.repartitionById(self.partitions, "partition")
            sorted_df = repartitioned_df.sortWithinPartitions(position).select(
                "payload", "partition"
            )
            sent_count += self._send(observer(sorted_df))
        return DeliveryReport(sent_count)

    def _send(self, df: DataFrame) -> int:
        observation = Observation()
        records = df.withColumnRenamed("payload", "value")
        observed_df = records.observe(observation, F.count("*").alias("messages"))
        observed_df.write.save(format="kafka", mode="append", **self.write_options())
        return observation.get["messages"]


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession,
    address: str,
    batch_limit: int | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, or a folder topic otherwise.

    A Kafka address may end in ``?partitions=N`` to distribute ordered messages across N partitions.
    ``batch_limit`` caps the micro-batch size: in messages for Kafka, in files for a folder.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address, batch_limit)
    location, _, partitions = address.removeprefix("kafka://").partition("?partitions=")
    servers, _, name = location.partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/name, not {address}")
    return KafkaTopic(
        spark, servers, name, batch_limit, kafka_options or {}, int(partitions or 1)
    )


def open_archived_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the ``trip_messages`` table as a topic, reading it in place."""
    return FolderTopic(spark, table_path(data_dir, "trip_messages"))
