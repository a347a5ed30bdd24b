"""Parquet tables with atomic, idempotent writes.

A stream replays a micro-batch if it fails between writing rows and committing its progress, and
batch jobs get rerun. Spark's built-in ``append`` would then duplicate rows, and ``overwrite``
deletes the old rows before the new ones are committed. Every write therefore carries a ``BatchId``,
goes to a new directory, and is skipped if that batch is already committed.

Each table supports a single writer and any number of concurrent readers.
"""

import json
from collections import deque
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.storage.folders import Folder, unique_name


class BatchId(NamedTuple):
    """Identifies a write by writer ID and per-writer sequence number."""

    writer: str
    number: int = 0

    @classmethod
    def unique(cls) -> Self:
        """Generate a batch ID that has not been committed to any table."""
        return cls(unique_name("once"))

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"


class AppendTable:
    """An append-only table with one directory per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)

    def append(self, df: DataFrame, batch: BatchId) -> None:
        """Append the rows unless the batch is already committed."""
        self.folder.write_once(f"batch={batch}", df.write.parquet)

    def batches(self) -> list[str]:
        """Return the committed batch IDs as strings."""
        return [name.removeprefix("batch=") for name in self.folder.names("batch=*")]

    def read(self) -> DataFrame:
        """Read all committed rows."""
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)


class LandingTable(AppendTable):
    """An ``AppendTable`` registered in the catalog for SQL access, created if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, path: str, schema: str):
        super().__init__(spark, path, schema)
        self.name = name
        location = self.folder.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema}) USING parquet"
            f" OPTIONS (recursiveFileLookup true) LOCATION '{location}'"
            f" TBLPROPERTIES (landing_folder '{location}')",
            {"name": name},
        )
        properties = spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": name}
        ).collect()
        if dict(properties).get("landing_folder") != self.folder.path:
            raise ValueError(f"table {name} already exists and does not lie in {path}")

    @classmethod
    def recreate(
        cls, spark: SparkSession, name: str, parent_dir: str, schema: str
    ) -> Self:
        """Drop the table if it exists and recreate it empty in a new directory under ``parent_dir``.

        Landing tables are external, so dropping one does not delete its files.
        """
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
        return cls(spark, name, f"{parent_dir}/{unique_name('table')}", schema)

    def append(self, df: DataFrame, batch: BatchId) -> None:
        super().append(df, batch)
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)


@dataclass(frozen=True)
class Version:
    """A snapshot of a ``VersionedTable``.

    ``partitions`` maps each partition to its data directory, and ``applied`` maps each writer to
    its latest batch number. ``metadata`` holds arbitrary values committed with the data.
    """

    number: int = 0
    partitions: dict[str, str] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    metadata: dict[str, Any] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        """The file name of this version's JSON manifest."""
        return f"version-{self.number:012d}.json"

    def holds(self, batch: BatchId) -> bool:
        """Return whether the batch has been applied."""
        return self.applied.get(batch.writer, -1) >= batch.number

    def as_batch(self) -> BatchId:
        """Return a batch ID for exporting this version's rows that is stable across retries."""
        return BatchId(f"{min(self.applied)}-version", self.number)


class VersionedTable:
    """A mutable table updated by overwriting whole partitions.

    ``partition`` is the partition expression. It must be non-null, have low cardinality (e.g. a
    date), and contain only letters, digits, ``-`` and ``_``. A write puts the changed partitions in
    a new directory and then commits a ``Version``, so a failure in between leaves the table
    unchanged. Superseded files are deleted after ``versions_kept`` further writes, and only if this
    instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
        versions_kept: int = 10,
    ):
        self.spark = spark
        self.schema = schema
        self.partition = F.lit("all") if partition is None else partition.cast("string")
        self.folder = Folder(spark, path)
        self._recent: deque[Version] = deque(maxlen=versions_kept)

    def latest(self) -> Version:
        """Return the current table version."""
        name = self.folder.last_name("version-*.json")
        return Version(**json.loads(self.folder.read_text(name))) if name else Version()

    def read(
        self, partitions: Iterable[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read ``partitions`` (default: all) as of ``version`` (default: latest)."""
        data_dirs = (version or self.latest()).partitions
        selected = (
            data_dirs.keys()
            if partitions is None
            else data_dirs.keys() & set(partitions)
        )
        paths = [
            self.folder.child(f"{data_dirs[name]}/part={name}")
            for name in sorted(selected)
        ]
        if not paths:
            # limit(0) tells the optimizer the relation is empty, so it can prune joins and unions.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        batch: BatchId,
        partitions: Iterable[str] | None = None,
        metadata: dict[str, Any] | None = None,
    ) -> None:
        """Overwrite ``partitions`` (default: all) with ``df``, saving ``metadata`` in the commit."""
        current = self.latest()
        if current.holds(batch):
            return
        replaced = current.partitions.keys() if partitions is None else set(partitions)
        retained = {
            name: data_dir
            for name, data_dir in current.partitions.items()
            if name not in replaced
        }
        written = self._write(df)
        if conflicts := sorted(retained.keys() & written.keys()):
            raise ValueError(
                f"rows fall into partitions that are not being replaced: {conflicts}"
            )
        self._record(
            Version(
                number=current.number + 1,
                partitions=retained | written,
                applied=current.applied | {batch.writer: batch.number},
                metadata=current.metadata if metadata is None else metadata,
            )
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        staging_dir = self.folder.new_draft()
        data_dir = unique_name("data")
        writer = df.withColumn("part", self.partition).write.partitionBy("part")
        writer.parquet(self.folder.child(staging_dir))
        self.folder.commit(staging_dir, data_dir)
        return {
            name.removeprefix("part="): data_dir
            for name in self.folder.names(f"{data_dir}/part=*")
        }

    def _record(self, version: Version) -> None:
        self.folder.write_text(version.file_name, json.dumps(asdict(version)))
        self._recent.append(version)
        in_use = {recent.file_name for recent in self._recent}
        in_use.update(
            data_dir
            for recent in self._recent
            for data_dir in recent.partitions.values()
        )
        self.folder.discard_own(keep=in_use)
