"""Maintain a stored streak table with incremental loads, late-arriving trips and retractions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import is_true
from streakline.operators.streaks import aggregate_by_slot, to_trip_spans
from streakline.schema import DEFAULT_GAP, DROPOFF, PAIR_KEYS, TRIP_COLUMNS
from streakline.storage.folders import Folder
from streakline.storage.streak_store import AggregatedColumn, StreakStore
from streakline.storage.tables import BatchId

# Half-open interval [start, end); None means unbounded.
Period = tuple[datetime | None, datetime | None]

# Lineage of each streak: its first and last run, and the latest delivery date of its late trips.
_LINEAGE_COLUMNS = (
    AggregatedColumn("first_run", "int", F.min),
    AggregatedColumn("last_run", "int", F.max),
    AggregatedColumn("last_delivery", "date", F.max),
)


def open_streak_store(
    spark: SparkSession, path: str, gap: timedelta = DEFAULT_GAP
) -> StreakStore:
    """Open the streak table with lineage columns ``first_run``, ``last_run``, ``last_delivery``."""
    return StreakStore(spark, path, gap, _LINEAGE_COLUMNS)


def add_period(
    store: StreakStore,
    trips: DataFrame,
    run_no: int,
    start: datetime | None = None,
    end: datetime | None = None,
    slots: DataFrame | None = None,
) -> None:
    """Merge trips with a drop-off time in ``[start, end)`` into the store as run ``run_no``.

    Stored streaks that these trips extend are replaced. The merge is idempotent per run number.
    If pre-aggregated ``slots`` from ``fold_periods`` are given, the trips are not rescanned.
    """
    if slots is None:
        spans = to_trip_spans(
            trips.where(_in_period(start, end)), *_run_lineage_columns(F.lit(run_no))
        )
        store.merge(spans, _run_batch_id(run_no))
    else:
        store.merge(slots, _run_batch_id(run_no), folded=True)


@contextmanager
def fold_periods(
    store: StreakStore, trips: DataFrame, periods: Mapping[int, Period]
) -> Iterator[dict[int, DataFrame]]:
    """Pre-aggregate trips into time slots in a single scan and yield them keyed by run number.

    A few outlier timestamps per file defeat Parquet data skipping, so each run would otherwise scan
    the whole archive. ``periods`` must be chronological and non-overlapping. Committed runs are
    skipped, as is a run that is the only one pending. The slots are valid until the context exits.
    """
    snapshot = store.table.latest()
    pending = {
        run_no: period
        for run_no, period in periods.items()
        if not snapshot.holds(_run_batch_id(run_no))
    }
    if len(pending) < 2:
        yield {}
        return
    (start, _), *_, (_, end) = pending.values()
    run_col = F.coalesce(
        *(F.when(_in_period(*period), run_no) for run_no, period in pending.items())
    )
    spans = to_trip_spans(
        trips.where(_in_period(start, end) & run_col.isNotNull()), run_col.alias("run")
    )
    slots = aggregate_by_slot(spans, store.gap, [*PAIR_KEYS, "run"])
    with Folder(trips.sparkSession, store.table.path).temporary("_periods") as temp_dir:
        slots.write.partitionBy("run").parquet(f"{temp_dir}/slots")
        staged_slots = trips.sparkSession.read.schema(slots.schema).parquet(
            f"{temp_dir}/slots"
        )
        with_lineage = staged_slots.select("*", *_run_lineage_columns(F.col("run")))
        yield {
            run_no: with_lineage.where(F.col("run") == run_no).drop("run")
            for run_no in pending
        }


def merge_deliveries(store: StreakStore, late_trips: DataFrame) -> None:
    """Merge late trips in ``delivered_on`` order, skipping dates that are already merged.

    If a date was previously merged with different trips, raise ``ValueError`` and merge nothing.
    """
    merged = store.notes().get("deliveries", {})
    incoming = _compute_delivery_checksums(late_trips)
    if conflicts := [
        day for day in incoming if merged.get(day, incoming[day]) != incoming[day]
    ]:
        raise ValueError(
            f"other trips were merged as delivered on {', '.join(conflicts)}"
        )
    for day in sorted(incoming.keys() - merged.keys()):
        delivered_trips = late_trips.where(F.col("delivered_on") == day)
        spans = to_trip_spans(
            delivered_trips, F.col("delivered_on").alias("last_delivery")
        )
        merged[day] = incoming[day]
        store.merge(spans, BatchId(f"delivery-{day}"), deliveries=merged)


def retract_trips(store: StreakStore, trips: DataFrame, condition: str) -> None:
    """Retract trips matching a SQL ``condition``, shrinking, splitting or deleting their streaks.

    ``trips`` must be the full set of trips merged into the store. The store records previously
    applied conditions, so a trip is retracted only once and is never reintroduced.
    """
    applied_conditions = store.notes().get("withdrawals", [])
    if condition in applied_conditions:
        return
    for applied_condition in applied_conditions:
        trips = trips.where(~is_true(F.expr(applied_condition)))
    retracted = trips.where(condition)
    remaining = trips.where(~is_true(F.expr(condition)))
    store.withdraw(
        to_trip_spans(retracted),
        to_trip_spans(remaining),
        withdrawals=[*applied_conditions, condition],
    )


def _in_period(start: datetime | None, end: datetime | None) -> Column:
    start_filter = (
        F.lit(True)
        if start is None
        else F.col(DROPOFF) >= clock.timestamp_literal(start)
    )
    return (
        start_filter
        if end is None
        else start_filter & (F.col(DROPOFF) < clock.timestamp_literal(end))
    )


def _run_lineage_columns(run_col: Column) -> list[Column]:
    return [run_col.alias("first_run"), run_col.alias("last_run")]


def _run_batch_id(run_no: int) -> BatchId:
    return BatchId(f"run-{run_no}")


def _compute_delivery_checksums(late_trips: DataFrame) -> dict[str, str]:
    """Compute an order-independent checksum for each delivery date by summing its trip hashes."""
    trip_hash = F.xxhash64(F.to_json(F.struct(*TRIP_COLUMNS))).cast("decimal(28, 0)")
    checksums = late_trips.groupBy("delivered_on").agg(F.sum(trip_hash)).collect()
    return {str(day): str(checksum) for day, checksum in sorted(checksums)}
