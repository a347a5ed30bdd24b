"""A persisted streak table that supports adding and retracting trips at any event time."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import ColumnOrName, full_partition_frame, bigint
from streakline.operators.frames import cache_scope, join_null_safe
from streakline.operators.streaks import (
    ROW_TOTAL,
    SPAN_SCHEMA,
    TRIP_TOTALS,
    spans_to_streaks,
    sessionize_slots,
    count_trips,
    end_ms,
    aggregate_by_slot,
    aggregate_spans,
    gap_millis,
    label_slots,
    merge_spans,
    slot_column,
)
from streakline.schema import DEFAULT_GAP, PAIR_KEYS
from streakline.storage.keyed_table import KeyedTable
from streakline.storage.scratch import scratch_scope
from streakline.storage.tables import BatchId

_SPAN_KEYS = (*PAIR_KEYS, "first_ms", "last_ms")


class AggregatedColumn(NamedTuple):
    """An extra column on stored streaks and the aggregate function used to merge its values."""

    name: str
    data_type: str
    combine: Callable[[str], Column]


# For a streak rebuilt after a retraction, the start time of the original streak.
_REVISED_FROM = AggregatedColumn("revised_from", "timestamp_ntz", F.min)


class StreakStore:
    """Stores streaks as spans so they can be extended and merged without the source trips.

    The table is partitioned by the weeks of a streak's first and last drop-off, so partitions can
    be pruned by name alone. An update reads only the partitions it could affect and writes only
    the streaks that change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: timedelta = DEFAULT_GAP,
        extra_columns: Sequence[AggregatedColumn] = (),
    ):
        self.gap = gap
        self.marks = [*extra_columns, _REVISED_FROM]
        schema = ", ".join(
            [SPAN_SCHEMA, *(f"{name} {dtype}" for name, dtype, _ in self.marks)]
        )
        partition_expr = F.concat_ws(
            "_", _week_number("first_ms"), _week_number("last_ms")
        )
        self.table = KeyedTable(spark, path, schema, _SPAN_KEYS, partition_expr)
        if self.notes().get("gap_ms") not in (None, gap_millis(gap)):
            raise ValueError(
                f"the streaks in {path} were built with another gap than {gap}"
            )

    def notes(self) -> dict[str, Any]:
        """Return the metadata accumulated across all commits."""
        return self.table.latest().metadata

    def read(self, *extra_columns: str) -> DataFrame:
        """Return all streaks with the ten standard columns, followed by ``extra_columns``."""
        return spans_to_streaks(self.table.read(), self.gap, *extra_columns)

    def merge(
        self, spans: DataFrame, batch: BatchId, folded: bool = False, **metadata: Any
    ) -> None:
        """Upsert trip spans, inserting new streaks and extending or merging existing ones.

        Missing extra columns are filled with null. Merging the same batch again is a no-op.
        Set ``folded`` for materialized ``aggregate_by_slot`` output to skip aggregating and caching it.
        """
        if self.table.latest().holds(batch):
            return
        totals = {
            **TRIP_TOTALS,
            **{column.name: column.combine for column in self.marks},
        }
        aligned_spans = self._with_all_marks(spans)
        existing_partitions = self.table.partitions()
        new_slots = (
            aligned_spans
            if folded
            else aggregate_by_slot(aligned_spans, self.gap, totals=totals)
        )
        with cache_scope() as cache:
            if not (
                affected_partitions := existing_partitions
                and self._reached_by(new_slots if folded else cache(new_slots))
            ):
                self._revise(
                    sessionize_slots(new_slots, self.gap, totals=totals),
                    None,
                    batch,
                    metadata,
                )
                return
            # Existing streaks have a null slot after the union.
            combined = new_slots.unionByName(
                self.table.read(affected_partitions), allowMissingColumns=True
            )
            streak_window = full_partition_frame(
                Window.partitionBy("streak_no", *PAIR_KEYS).orderBy("first_ms")
            )
            labelled = label_slots(combined, self.gap)
            changed = labelled.withColumn(
                "new_slots", F.count("slot").over(streak_window)
            )
            changed = cache(changed.where(F.col("new_slots") > 0))
            superseded = changed.where(
                "slot IS NULL AND (first_ms > streak_first_ms OR last_ms < streak_last_ms)"
            )
            self._revise(
                aggregate_spans(changed, [*PAIR_KEYS, "streak_no"], totals),
                superseded,
                batch,
                metadata,
            )

    def withdraw(
        self, retracted: DataFrame, remaining: DataFrame, **metadata: Any
    ) -> None:
        """Rebuild the streaks containing ``retracted`` trip spans from the ``remaining`` spans.

        Together, the two inputs must cover every trip in those streaks. Each rebuilt streak records
        the original streak's start time in ``revised_from``.
        """
        with scratch_scope(retracted.sparkSession) as materialize:
            retracted_slots = materialize(
                aggregate_by_slot(retracted, self.gap, totals=ROW_TOTAL)
            )
            existing_slots = self._slots_of(
                self.table.read(self._reached_by(retracted_slots))
            )
            affected_streaks = join_null_safe(
                existing_slots,
                retracted_slots.select("slot", *PAIR_KEYS),
                ["slot", *PAIR_KEYS],
                "semi",
            )
            affected_streaks = materialize(
                affected_streaks.select(*_SPAN_KEYS, "trip_rows").distinct()
            )

            revised_from = clock.from_epoch_ms("first_ms").alias("revised_from")
            affected_slots = materialize(
                self._slots_of(affected_streaks).select(
                    "slot", *PAIR_KEYS, revised_from
                )
            )
            slotted = remaining.select("*", slot_column(self.gap))
            retained_spans = join_null_safe(
                slotted, affected_slots, ["slot", *PAIR_KEYS]
            )
            rebuilt_streaks = materialize(
                merge_spans(retained_spans, self.gap, [*PAIR_KEYS, "revised_from"])
            )

            expected = count_trips(affected_streaks)
            actual = count_trips(rebuilt_streaks) + count_trips(retracted_slots)
            if expected != actual:
                raise ValueError(
                    f"the streaks to revise hold {expected} trips, but {actual} were given"
                )
            self._revise(
                self._with_all_marks(rebuilt_streaks),
                affected_streaks,
                BatchId.unique(),
                metadata,
            )

    def _revise(
        self,
        streaks: DataFrame,
        deleted: DataFrame | None,
        batch: BatchId,
        new_metadata: Mapping,
    ) -> None:
        metadata = {**self.notes(), **new_metadata, "gap_ms": gap_millis(self.gap)}
        self.table.revise(streaks.drop("streak_no"), batch, deleted, metadata)

    def _with_all_marks(self, spans: DataFrame) -> DataFrame:
        missing = [column for column in self.marks if column.name not in spans.columns]
        return spans.withColumns(
            {column.name: F.lit(None).cast(column.data_type) for column in missing}
        )

    def _reached_by(self, spans: DataFrame) -> list[str]:
        """Return the partitions whose week range is within one gap of any span."""
        first_week = _week_number(F.col("first_ms") - gap_millis(self.gap))
        week_ranges = (
            spans.select(first_week, _week_number(end_ms(self.gap)))
            .distinct()
            .collect()
        )
        weeks = {week for first, last in week_ranges for week in range(first, last + 1)}
        return [
            name
            for name in self.table.partitions()
            if not weeks.isdisjoint(_partition_week_range(name))
        ]

    def _slots_of(self, streaks: DataFrame) -> DataFrame:
        """Explode streaks into one row per ``slot``. Streaks of the same pair never share a slot."""
        slots = F.sequence(
            slot_column(self.gap), "last_ms", bigint(gap_millis(self.gap))
        )
        return streaks.withColumn("slot", F.explode(slots))


def _week_number(ms: ColumnOrName) -> Column:
    return clock.period_index(ms, clock.WEEK_MS)


def _partition_week_range(partition: str) -> range:
    first, last = map(int, partition.split("_"))
    return range(first, last + 1)
