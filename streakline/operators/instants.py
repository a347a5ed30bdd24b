"""Window operations over a zone pair's drop-offs without sorting the whole pair in one task.

Trips are first aggregated into *instants*, one row per pair and millisecond, so duplicate trips
share a row. Instants are then partitioned into time *chunks* that are sorted independently.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import full_partition_frame, bigint, preceding_frame
from streakline.operators.frames import repartition_by_keys
from streakline.operators.streaks import to_trip_spans
from streakline.schema import PAIR_KEYS


def aggregate_dropoff_instants(
    trips: DataFrame, chunk_ms: int | None = None
) -> DataFrame:
    """Aggregate ``trip_rows`` and ``passengers`` per zone pair and drop-off time (``at_ms``).

    If ``chunk_ms`` is set, rows are also assigned a ``chunk`` of that length and partitioned by
    chunk and pair first, so operations over ``chunk_window`` need no additional shuffle.
    """
    spans = to_trip_spans(trips)
    keys = [*PAIR_KEYS, F.col("first_ms").alias("at_ms")]
    if chunk_ms is not None:
        chunk = clock.period_index("first_ms", chunk_ms)
        spans = repartition_by_keys(spans, chunk, *PAIR_KEYS)
        keys = [*keys, chunk.alias("chunk")]
    instants = spans.groupBy(*keys)
    return instants.agg(
        F.count("*").alias("trip_rows"), F.sum("passengers").alias("passengers")
    )


def chunk_window(pair_first: bool = False) -> WindowSpec:
    """Return a window partitioned by zone pair and ``chunk``, ordered by time.

    ``pair_first`` keeps a pair's chunks adjacent in the output, improving shuffle compression.
    """
    keys = [*PAIR_KEYS, "chunk"] if pair_first else ["chunk", *PAIR_KEYS]
    return Window.partitionBy(*keys).orderBy("at_ms")


def assign_overlapping_chunks(
    instants: DataFrame, chunk_ms: int, look_back_ms: int = 0, look_ahead_ms: int = 0
) -> DataFrame:
    """Assign each instant to its ``chunk`` and replicate it to chunks that need it as context.

    ``chunk_window`` then covers everything from ``look_back_ms`` before to ``look_ahead_ms``
    after each row marked ``is_own``. Filter on ``is_own`` afterwards to drop the replicas.
    """
    at_ms = F.col("at_ms")
    first_chunk = clock.period_index(at_ms - look_ahead_ms, chunk_ms)
    last_chunk = clock.period_index(at_ms + look_back_ms, chunk_ms)
    replicated = instants.withColumn(
        "chunk", F.explode(F.sequence(first_chunk, last_chunk))
    )
    return replicated.withColumn(
        "is_own", F.col("chunk") == clock.period_index(at_ms, chunk_ms)
    )


def count_waits(instants: DataFrame) -> DataFrame:
    """Count occurrences (``waits``) of each ``wait_ms`` between a pair's consecutive drop-offs.

    Waits are pre-aggregated within each chunk. Only those counts are shuffled by pair, to fill in
    the waits across chunk boundaries. A pair may have multiple rows with the same ``wait_ms``.
    Input without a ``chunk`` column is split into hourly chunks.
    """
    if "chunk" not in instants.columns:
        instants = instants.withColumn(
            "chunk", clock.period_index("at_ms", clock.HOUR_MS)
        )
    window = chunk_window(pair_first=True)
    with_waits = instants.select(
        "*",
        (F.col("at_ms") - F.lag("at_ms").over(window)).alias("wait"),
        F.max("at_ms").over(full_partition_frame(window)).alias("last_ms"),
    )
    # Each instant contributes one nonzero wait, plus a wait of 0 for each additional trip.
    stacked_waits = F.stack(
        F.lit(2), "wait", bigint(1), bigint(0), F.col("trip_rows") - 1
    )
    # Only a chunk's first row, whose wait is still null, carries the chunk's time bounds.
    is_chunk_start = F.isnull("wait_ms")
    counts = (
        with_waits.select("*", stacked_waits.alias("wait_ms", "waits"))
        .where(F.col("waits") > 0)
        .groupBy(*PAIR_KEYS, "chunk", "wait_ms")
        .agg(
            F.sum("waits").alias("waits"),
            F.min(F.when(is_chunk_start, F.col("at_ms"))).alias("first_ms"),
            F.max(F.when(is_chunk_start, F.col("last_ms"))).alias("last_ms"),
        )
    )
    previous_ms = F.max("last_ms").over(
        preceding_frame(Window.partitionBy(*PAIR_KEYS).orderBy("first_ms"))
    )
    wait_ms = F.coalesce("wait_ms", F.col("first_ms") - previous_ms)
    return counts.select(*PAIR_KEYS, wait_ms.alias("wait_ms"), "waits").where(
        F.isnotnull("wait_ms")
    )
