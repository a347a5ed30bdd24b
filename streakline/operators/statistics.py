"""Exact column profiling without loading all of a group's values into one task.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. This module
instead counts each value, sums the counts into narrow buckets (the ``band`` column), and sorts only
the few buckets that contain a quantile position.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions.columns import full_partition_frame, cumulative_frame
from streakline.functions.values import finite
from streakline.operators.frames import join_null_safe

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")

# Buckets are about 0.4 percent wide, so fewer than 400,000 cover the full range of doubles.
_BUCKETS_PER_LOG_UNIT = 256


def profile(df: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``value_count`` and ``STATISTICS`` per field, grouped by ``keys``.

    ``column_name`` holds the field name. NaN and infinite values are treated as missing.
    """
    aggregations = {
        "row_count": lambda _: F.count("*"),
        "value_count": F.count,
        "mean_value": F.avg,
        "std_value": F.stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    stats_df = compute_field_stats(df, keys, fields, aggregations)
    numeric_df = df.select(
        *keys, *(_finite_values(field).alias(field) for field in fields)
    )
    unpivoted_df = numeric_df.unpivot(list(keys), list(fields), "column_name", "value")
    group_keys = [*keys, "column_name"]
    return join_null_safe(
        stats_df,
        exact_quantiles(unpivoted_df, group_keys, QUARTILES),
        group_keys,
        "left",
    )


def compute_field_stats(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    aggregations: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Aggregate each field's finite values in one pass, returning one row per group and field."""

    def build_stats_struct(field: str) -> Column:
        values = _finite_values(field)
        agg_exprs = (
            agg_func(values).alias(name) for name, agg_func in aggregations.items()
        )
        return F.struct(F.lit(field).alias("column_name"), *agg_exprs)

    aggregated_df = df.groupBy(*keys).agg(
        F.array(*map(build_stats_struct, fields)).alias("measured")
    )
    return aggregated_df.select(*keys, F.inline("measured"))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute one column per named quantile of ``value``, omitting groups with only nulls.

    Quantile q is the value at position q * (n - 1) in sorted order, interpolated linearly.
    """
    value = F.col("value")
    positions = {name: (F.col("total") - 1) * float(q) for name, q in quantiles.items()}
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = (
        df.where(value.isNotNull())
        .groupBy(*keys, value)
        .count()
        .withColumn("band", bucket)
    )
    quantile_buckets = _find_quantile_buckets(
        value_counts, keys, list(positions.values())
    )

    bucket_window = cumulative_frame(Window.partitionBy(*keys, "band").orderBy(value))
    cumulative_counts = join_null_safe(
        value_counts, quantile_buckets, [*keys, "band"]
    ).withColumn(
        "below",
        F.col("below_band") + F.sum("count").over(bucket_window) - F.col("count"),
    )

    def interpolate(position: Column) -> Column:
        low = F.max(F.when(_contains_position(F.floor(position)), value))
        high = F.max(F.when(_contains_position(F.ceil(position)), value))
        return low + (high - low) * F.max(position % 1)

    return cumulative_counts.groupBy(*keys).agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def _find_quantile_buckets(
    value_counts: DataFrame, keys: Sequence[str], positions: list[Column]
) -> DataFrame:
    """Return the buckets that contain the floor or ceiling of any quantile position.

    ``total`` counts all values in the group, and ``below_band`` counts those in lower buckets.
    """
    group_window = Window.partitionBy(*keys).orderBy("band")
    bucket_counts = value_counts.groupBy(*keys, "band").agg(
        F.sum("count").alias("count")
    )
    cumulative_counts = bucket_counts.select(
        "*",
        (F.sum("count").over(cumulative_frame(group_window)) - F.col("count")).alias(
            "below"
        ),
        F.sum("count").over(full_partition_frame(group_window)).alias("total"),
    )
    bounding_positions = F.array(*map(F.floor, positions), *map(F.ceil, positions))
    quantile_buckets = cumulative_counts.where(
        F.exists(bounding_positions, _contains_position)
    )
    return quantile_buckets.select(
        *keys, "band", "total", F.col("below").alias("below_band")
    )


def _contains_position(position: Column) -> Column:
    """Check whether a zero-based sort position falls in ``[below, below + count)``."""
    return (position - F.col("below")).between(0, F.col("count") - 1)


def _finite_values(field: str) -> Column:
    return finite(F.col(field.lower()).cast("double"))
