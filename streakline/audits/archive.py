"""Data profiling for the trip archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.operators.statistics import STATISTICS, compute_field_stats, profile
from streakline.operators.trips import dropoff_date
from streakline.schema import DROPOFF, NUMERIC_FIELDS

_MEASURED_FIELDS = ("passenger_count", "trip_distance", "tip_amount")
_ESTIMATED_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
_QUANTILE_ACCURACY = 2000
_HLL_LG_CONFIG_K = 14
_DAYS_PER_WEEK = 7


def profile_by_day(trips: DataFrame) -> DataFrame:
    """Compute exact passenger count, distance and tip statistics per drop-off date."""
    dated_trips = trips.select(dropoff_date(), *_MEASURED_FIELDS)
    return profile(dated_trips, ["dropoff_date"], _MEASURED_FIELDS).select(
        "dropoff_date",
        "column_name",
        "value_count",
        (F.col("row_count") - F.col("value_count")).alias("null_count"),
        *STATISTICS,
    )


def estimate_profile(trips: DataFrame) -> DataFrame:
    """Profile the numeric trip columns in one pass, estimating quantiles with mergeable sketches.

    Count, mean, min and max are exact. Quantile rank error is at most 0.05 percent.
    """
    probabilities = list(_ESTIMATED_QUANTILES.values())
    aggregations = {
        "value_count": F.count,
        "mean_value": F.avg,
        "min_value": F.min,
        "quantiles": lambda column: F.percentile_approx(
            column, probabilities, _QUANTILE_ACCURACY
        ),
        "max_value": F.max,
    }
    stats = compute_field_stats(
        trips, [], [field.lower() for field in NUMERIC_FIELDS], aggregations
    )
    quantiles = (
        F.get("quantiles", i).alias(name) for i, name in enumerate(_ESTIMATED_QUANTILES)
    )
    return stats.select(
        "column_name", "value_count", "mean_value", "min_value", *quantiles, "max_value"
    )


def estimate_active_pairs(trips: DataFrame) -> DataFrame:
    """Estimate the distinct zone pair count for each drop-off date and its trailing week.

    Builds one HyperLogLog sketch per day (standard error 0.8 percent) and merges seven of them for
    each week, so the trips are read once and never shuffled.
    """
    zone_columns = ("pulocationid", "dolocationid")
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the null flags.
    pair_hash = F.xxhash64(*zone_columns, *map(F.isnull, zone_columns))
    daily_sketches = (
        trips.where(F.isnotnull(DROPOFF))
        .groupBy(dropoff_date())
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(pair_hash, _HLL_LG_CONFIG_K).alias("pairs"),
        )
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(_DAYS_PER_WEEK)))))
        .groupBy(F.date_add("dropoff_date", "age").alias("dropoff_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("trips"))).alias("trip_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("pairs"))).alias(
                "day_pairs"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("week_pairs"),
        )
        .where(F.isnotnull("trip_rows"))
    )
