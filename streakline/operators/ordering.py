"""Global row numbering and running maxima that avoid a single-partition sort.

Both operators split the ordered rows into ranges, process the ranges in parallel, and propagate
one value per range across the range boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions.columns import ColumnOrName, constant_array, preceding_frame
from streakline.storage.scratch import materialize

_POSITION_BITS_PER_RANGE = 16


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as column ``name``, from ``start`` in ``order_by`` order.

    The range-partitioned rows are materialized first, so counting and numbering see the same
    partition boundaries even if a task is retried. Collects one row per partition to the driver.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    )
    materialized_df = materialize(sorted_df)
    partition_stats = sorted(
        materialized_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )

    # IDs are consecutive within a partition, so each partition needs a single offset.
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 0)
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = start - first_id
        start += row_count
    row_number = F.col("_id") + F.get(constant_array(offsets), "_range")
    return materialized_df.select(*df.columns, row_number.alias(name))


def with_max_before(
    df: DataFrame, key_col: str, position_col: str, value_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with the per-key maximum of ``value_col`` over all preceding rows.

    Rows are ordered by ``position_col``. Keys must not be null and positions must be unique within
    a key, like file line numbers. This caps each range at 65,536 rows, regardless of key skew.
    """
    bucketed_df = df.withColumn(
        "_range", F.shiftright(position_col, _POSITION_BITS_PER_RANGE)
    )
    preceding_ranges_window = preceding_frame(
        Window.partitionBy(key_col).orderBy("_range")
    )
    preceding_max_df = (
        bucketed_df.groupBy("_range", key_col)
        .agg(F.max(value_col).alias("_greatest"))
        .select(
            "_range",
            key_col,
            F.max("_greatest").over(preceding_ranges_window).alias("_carried"),
        )
    )
    preceding_rows_window = preceding_frame(
        Window.partitionBy("_range", key_col).orderBy(position_col)
    )
    running_max = F.greatest("_carried", F.max(value_col).over(preceding_rows_window))
    return bucketed_df.join(preceding_max_df, ["_range", key_col]).select(
        *df.columns, running_max.alias(name)
    )
