"""A merge-on-read table whose upsert and delete cost scales with the change, not the table size."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.functions.columns import bigint
from streakline.operators.frames import join_null_safe
from streakline.storage.tables import BatchId, Version, VersionedTable


class KeyedTable:
    """A table in which each write replaces all earlier rows with the same ``keys``.

    A write adds a delta *layer* containing only its own rows and tombstones, and reads filter out
    superseded rows with a join. Compaction is tiered: every ``fan_in`` layers are merged into one,
    then every ``fan_in`` of those, and so on, which keeps write amplification logarithmic. A row's
    ``partition`` must be determined by its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: Column,
        fan_in: int = 32,
    ):
        self.path = path
        self.keys = list(keys)
        self.fan_in = fan_in
        layer_schema = f"{schema}, _layer bigint, _is_deleted boolean"
        self._layers = VersionedTable(
            spark, path, layer_schema, F.concat_ws("_", partition, "_layer")
        )

    def latest(self) -> Version:
        """Return the latest version of the table."""
        return self._layers.latest()

    def partitions(self, version: Version | None = None) -> dict[str, list[str]]:
        """Map each partition to its layer names, oldest first."""
        layers = defaultdict(list)
        for name in sorted(
            (version or self.latest()).partitions, key=_parse_layer_number
        ):
            layers[name.rpartition("_")[0]].append(name)
        return layers

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        version = self.latest()
        layers = self.partitions(version)
        layer_groups = [
            layers[name] for name in (layers if partitions is None else partitions)
        ]
        return (
            self._flattened(layer_groups, version)
            .where(F.isnull("_is_deleted"))
            .drop("_is_deleted")
        )

    def revise(
        self,
        df: DataFrame,
        batch_id: BatchId,
        deleted: DataFrame | None = None,
        metadata: dict[str, Any] | None = None,
    ) -> None:
        """Delete the keys in ``deleted``, then upsert ``df``. Replaying a batch is a no-op."""
        current_version = self.latest()
        if current_version.holds(batch_id):
            return
        if deleted is not None:
            tombstones = deleted.select(*self.keys, F.lit(True).alias("_is_deleted"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        layer = max(map(_parse_layer_number, current_version.partitions), default=0) + 1
        self._layers.replace(
            df.withColumn("_layer", bigint(layer)), batch_id, [], metadata
        )
        self._compact(layer)

    def _compact(self, layer: int) -> None:
        """Compact the span of layers completed by ``layer``, in partitions with more than one of them."""
        version, span = self.latest(), 1
        while layer % (span * self.fan_in) == 0:
            span *= self.fan_in
        layers = self.partitions(version).values()
        candidates = (
            [name for name in names if _parse_layer_number(name) > layer - span]
            for names in layers
        )
        if layer_groups := [names for names in candidates if len(names) > 1]:
            merged_df = self._flattened(layer_groups, version).withColumn(
                "_layer", bigint(layer)
            )
            # Retain tombstones while older layers may still contain rows for the deleted keys.
            compacted_df = (
                merged_df if span < layer else merged_df.where(F.isnull("_is_deleted"))
            )
            self._layers.replace(
                compacted_df,
                BatchId("compaction", version.number),
                chain(*layer_groups),
            )

    def _flattened(self, layer_groups: list[list[str]], version: Version) -> DataFrame:
        """Merge each partition's layers, keeping the latest rows and tombstones for each key."""
        df = self._layers.read(chain(*layer_groups), version)
        deltas_df = self._layers.read(
            chain(*(names[1:] for names in layer_groups)), version
        )
        latest_layer_df = deltas_df.groupBy(*self.keys).agg(
            F.max("_layer").alias("_newest")
        )
        return (
            join_null_safe(df, latest_layer_df, self.keys, "left")
            .where(F.isnull("_newest") | (F.col("_layer") == F.col("_newest")))
            .drop("_layer", "_newest")
        )


def _parse_layer_number(layer_name: str) -> int:
    return int(layer_name.rpartition("_")[2])
