"""DataFrame helpers for joins, partitioning and caching."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Cache = Callable[[DataFrame], DataFrame]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns with null-safe equality, so null zones match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(keys: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Add a broadcast hint to a materialized table of numeric keys with at most ``max_rows`` rows.

    Without the hint, Spark would shuffle the other side of the join before finding this one small.
    """
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def ensure_min_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive parsing.

    A scan that already has partitions for half the cores is returned unchanged, which avoids
    shuffling large inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *keys)


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` so that two downstream operations on them share one shuffle.

    Each task then holds state for both operations, so the session's partition count is doubled.
    """
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return df.repartition(
        2 * int(aqe_partitions or conf.get("spark.sql.shuffle.partitions")), *keys
    )


@contextmanager
def cache_scope() -> Iterator[Cache]:
    """Yield a function that caches a DataFrame until the context exits.

    Caching preserves lineage, so partitions lost in an executor failure are recomputed.
    """
    with ExitStack() as stack:

        def cache(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist)
            return df.persist()

        yield cache
