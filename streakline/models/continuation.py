"""Predict the probability that an active streak continues."""

import math
import operator
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import is_true
from streakline.models.evaluation import report_errors, squared_error
from streakline.operators.instants import (
    chunk_window,
    aggregate_dropoff_instants,
    assign_overlapping_chunks,
)
from streakline.operators.streaks import gap_millis
from streakline.schema import DEFAULT_GAP, PAIR_KEYS
from streakline.storage.scratch import materialize

# Lookback length in gaps, and chunk length in lookbacks. Each chunk is sorted by a single task.
_LOOKBACK_GAPS = 6
_LOOKBACKS_PER_CHUNK = 12
# Maps each closeness feature to the lag of the earlier drop-off it is measured against.
_CLOSENESS_LAGS = {"last_closeness": 1, "third_closeness": 3, "sixth_closeness": 6}
_MAX_CLOSENESS = 6


def build_continuation_examples(
    trips: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Build one labelled example per zone pair and ``dropoff_time``.

    The ``continued`` label is true if another drop-off follows within one gap. The features
    measure *closeness* to three of the pair's earlier drop-offs: 0 for an interval of six gaps
    or more, increasing by 1 each time the interval halves.
    """
    gap_ms = gap_millis(gap)
    lookback_ms = _LOOKBACK_GAPS * gap_ms
    at_ms, window = F.col("at_ms"), chunk_window()

    def compute_closeness(lag: int) -> Column:
        wait_ms = F.least(at_ms - F.lag(at_ms, lag).over(window), F.lit(lookback_ms))
        return F.least(F.ceil(F.log2(lookback_ms / wait_ms)), F.lit(_MAX_CLOSENESS))

    instants = assign_overlapping_chunks(
        aggregate_dropoff_instants(trips),
        chunk_ms=_LOOKBACKS_PER_CHUNK * lookback_ms,
        look_back_ms=lookback_ms,
        look_ahead_ms=gap_ms,
    )
    examples = instants.select(
        *PAIR_KEYS,
        clock.from_epoch_ms(at_ms).alias("dropoff_time"),
        is_true(F.lead(at_ms).over(window) - at_ms <= gap_ms).alias("continued"),
        *(compute_closeness(lag).alias(name) for name, lag in _CLOSENESS_LAGS.items()),
        "is_own",
    )
    return examples.where("is_own").drop("is_own")


@dataclass(frozen=True)
class ContinuationModel:
    """Logistic regression on a zone pair's recent drop-offs and the hour of day.

    Total trip volume is excluded to avoid target leakage: for a rare pair it mostly counts the
    burst being predicted. ``weights`` is empty if all training examples have the same label.
    """

    training_share: float
    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit the model on the output of ``build_continuation_examples``.

        Identical examples are aggregated first, so each solver iteration reads a few thousand
        weighted rows instead of the full archive.
        """
        label = F.col("continued").cast("double").alias("label")
        weighted = materialize(
            examples.groupBy(*_CLOSENESS_LAGS, _hour(), label).count()
        )
        (base_rate,) = weighted.select(
            F.sum(F.col("label") * F.col("count")) / F.sum("count")
        ).first()
        if base_rate in (None, 0, 1):
            return cls(base_rate or 0.0)
        estimator = LogisticRegression(
            weightCol="count", regParam=1e-5, maxIter=30, tol=1e-4
        )
        model = estimator.fit(
            weighted.withColumn(
                "features", array_to_vector(F.array(*_feature_columns()))
            )
        )
        return cls(base_rate, model.intercept, tuple(map(float, model.coefficients)))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the predicted continuation ``probability`` to each example."""
        if not self.weights:
            return examples.withColumn("probability", F.lit(self.training_share))
        log_odds = sum(
            map(operator.mul, self.weights, _feature_columns()), F.lit(self.intercept)
        )
        probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
        return examples.select("*", _hour()).select(*examples.columns, probability)


def score_later_dropoffs(
    trips: DataFrame, cutoff: datetime, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Train on drop-offs before the cutoff, score the rest, and log MSE against the base rate.

    Training stops one gap before the cutoff, since later labels would leak holdout trips.
    """
    examples = materialize(build_continuation_examples(trips, gap))
    dropoff_time = F.col("dropoff_time")
    model = ContinuationModel.fit(
        examples.where(dropoff_time < clock.timestamp_literal(cutoff - gap))
    )
    scored = model.predict(
        examples.where(dropoff_time >= clock.timestamp_literal(cutoff))
    )
    report_errors(
        scored, squared_error, "continued", "probability", F.lit(model.training_share)
    )
    return scored.select(*PAIR_KEYS, dropoff_time, "continued", "probability")


def _hour() -> Column:
    return F.hour("dropoff_time").alias("hour")


def _feature_columns() -> list[Column]:
    closeness_cols = [F.col(name) for name in _CLOSENESS_LAGS]
    recency_flags = [F.signum(closeness) for closeness in closeness_cols]
    angle = F.col("hour") * (2 * math.pi / clock.HOURS_PER_DAY)
    return [*closeness_cols, *recency_flags, F.sin(angle), F.cos(angle)]
