"""Per-message watermarks for an ordered log.

A trip's watermark is the maximum drop-off time at lower offsets, minus the allowed delay. Spark's
built-in watermark only advances between micro-batches, so the rows it drops depend on batch
boundaries. This watermark is a running maximum over offsets and is independent of batching.

The log is split at offset quantiles into ranges of similar size, a few per shuffle partition.
Tasks scan the ranges in parallel; the driver collects one summary row per range to combine them.

*Arrivals* are rows with a ``msg_offset`` and the drop-off time in milliseconds as ``last_ms``.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import constant_array, is_true, preceding_frame

_RANGES_PER_PARTITION = 8


class OffsetRange(NamedTuple):
    """A range of consecutive messages, with its maximum drop-off time and drop-off count."""

    first_offset: int
    last_offset: int
    latest_ms: int | None
    trips: int


def delay_millis(delay: timedelta) -> int:
    """Convert the watermark delay to milliseconds, rejecting negative values."""
    if delay < timedelta(0):
        raise ValueError(f"the delay must not be negative, not {delay}")
    return clock.to_millis(delay)


def later(one: int | None, other: int | None) -> int | None:
    """Return the later of two timestamps, ignoring None unless both are None."""
    return max(
        (timestamp for timestamp in (one, other) if timestamp is not None), default=None
    )


def compute_offset_ranges(arrivals: DataFrame) -> list[OffsetRange]:
    """Split the arrivals into ranges of similar size, sorted by offset.

    Scans ``arrivals`` twice, so it should be cached or materialized.
    """
    num_partitions = int(arrivals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = _RANGES_PER_PARTITION * num_partitions
    quantiles = constant_array((i / num_ranges for i in range(1, num_ranges)), "double")
    (bounds,) = arrivals.select(
        F.percentile_approx("msg_offset", quantiles, 10 * num_ranges)
    ).first()
    ranges = _with_range_no(arrivals, bounds or []).groupBy("_range")
    summaries = ranges.agg(
        F.min("msg_offset"), F.max("msg_offset"), F.max("last_ms"), F.count("last_ms")
    )
    return sorted(
        OffsetRange(*summary) for summary in summaries.drop("_range").collect()
    )


def with_watermark(
    arrivals: DataFrame,
    ranges: Sequence[OffsetRange],
    delay: timedelta,
    initial_max_ms: int | None = None,
) -> DataFrame:
    """Add ``latest_ms`` (maximum drop-off time at lower offsets), ``watermark_ms`` and ``is_late``.

    ``ranges`` is the result of ``compute_offset_ranges(arrivals)``. ``initial_max_ms`` is the
    maximum drop-off time before the first range, if any.
    """
    prefix_maxima = accumulate([initial_max_ms, *(r.latest_ms for r in ranges)], later)
    preceding_window = preceding_frame(
        Window.partitionBy("_range").orderBy("msg_offset")
    )
    latest_ms = F.greatest(
        F.get(constant_array(prefix_maxima), "_range"),
        F.max("last_ms").over(preceding_window),
    )
    return (
        _with_range_no(arrivals, [r.first_offset for r in ranges[1:]])
        .select(*arrivals.columns, latest_ms.alias("latest_ms"))
        .withColumn("watermark_ms", F.col("latest_ms") - delay_millis(delay))
        .withColumn("is_late", is_true(F.col("last_ms") < F.col("watermark_ms")))
    )


def number_by_offset(messages: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number in offset order as column ``name``, without materializing data."""
    ranges = compute_offset_ranges(messages.withColumn("last_ms", F.lit(0)))
    prefix_counts = constant_array(accumulate((r.trips for r in ranges), initial=0))
    local_rank = F.row_number().over(Window.partitionBy("_range").orderBy("msg_offset"))
    with_range = _with_range_no(messages, [r.first_offset for r in ranges[1:]])
    return with_range.select(
        *messages.columns, (F.get(prefix_counts, "_range") + local_rank).alias(name)
    )


def _with_range_no(arrivals: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Add ``_range``, the number of sorted ``bounds`` at or below ``msg_offset``.

    Each projection is one binary search step. Unlike higher-order functions, these support codegen.
    """
    with_range = arrivals.withColumns(
        {"_cuts": constant_array(bounds), "_range": F.lit(0)}
    )
    for bit in reversed(range(len(bounds).bit_length())):
        candidate = f"_range + {2**bit}"
        step = F.expr(
            f"IF(msg_offset >= try_element_at(_cuts, {candidate}), {candidate}, _range)"
        )
        with_range = with_range.withColumn("_range", step)
    return with_range.drop("_cuts")
