"""Sessionize taxi trips into streaks with PySpark, in batch and streaming modes."""

from streakline.operators.ranking import best_streak_per_pair, rank_pairs, rank_streaks
from streakline.operators.streaks import find_streaks

__all__ = ["best_streak_per_pair", "find_streaks", "rank_pairs", "rank_streaks"]
