"""Rank streaks and zone pairs by descending streak duration.

Ties are common and are broken by start time, pickup zone and drop-off zone, with null zones first.
Streaks are unique by zone pair and start time, so the order is total and ranks are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions.columns import ColumnOrName
from streakline.operators.frames import cache_scope
from streakline.operators.ordering import number_rows
from streakline.schema import DURATION, PAIR_KEYS, STREAK_SUMMARY_COLUMNS


def _longest_first_order() -> list[ColumnOrName]:
    return [F.desc(DURATION), "session_start", *PAIR_KEYS]


def rank_streaks(streaks: DataFrame, rank_col: str = "streak_rank") -> DataFrame:
    """Rank all streaks from 1, longest first, in the column ``rank_col``."""
    return number_rows(streaks, _longest_first_order(), rank_col)


def longest(streaks: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` longest streaks with their ``streak_rank``.

    Each task emits only its local top N, and only the global top N are ranked in one partition.
    """
    order_by = _longest_first_order()
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return streaks.orderBy(*order_by).limit(n).withColumn("streak_rank", rank)


def get_longest_per_group(
    streaks: DataFrame, keys: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the ``n`` longest streaks per group, ranked in the column ``rank_col``.

    Spark also applies the limit before the shuffle, so a large group is never shuffled in full.
    """
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*_longest_first_order())
    )
    return streaks.withColumn(rank_col, rank).where(F.col(rank_col) <= n)


def best_streak_per_pair(streaks: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the longest streak per zone pair and ``extra_keys``, taking the earliest on ties."""
    return get_longest_per_group(streaks, [*PAIR_KEYS, *extra_keys], 1, "_place").drop(
        "_place"
    )


def rank_pairs(streaks: DataFrame) -> DataFrame:
    """Return each zone pair's longest streak, ranked from 1 in ``pair_rank``."""
    # Cache because a sort reads its input twice, once to sample the range partition bounds.
    with cache_scope() as cache:
        longest_per_pair = cache(
            best_streak_per_pair(streaks.select(*STREAK_SUMMARY_COLUMNS))
        )
        return rank_streaks(longest_per_pair, "pair_rank")
