"""Predict trip tips and impute missing tips in streak totals."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.values import finite
from streakline.models.evaluation import absolute_error, report_errors
from streakline.operators.frames import join_null_safe
from streakline.operators.streaks import (
    TRIP_TOTALS,
    merge_spans,
    streak_bounds,
    to_trip_spans,
)
from streakline.operators.trips import pair_columns
from streakline.schema import DEFAULT_GAP, DROPOFF, PAIR_KEYS
from streakline.storage.scratch import materialize

_MAX_TIP = 100.0
_MEDIAN_ACCURACY = 1000


@dataclass(frozen=True)
class TipModel:
    """Tip predictor based on the median tip rate per payment type.

    Tips scale with the fare, and cash tips are not recorded. Medians keep the absolute error low
    and are robust to outliers. Without a fare, the prediction falls back to the trip distance,
    then to the payment type's median tip, then to the global mean tip.
    """

    rates: DataFrame
    mean_tip: float

    @classmethod
    def fit(cls, trips: DataFrame) -> Self:
        """Fit the model in a single pass over trips with a tip between 0 and 100."""
        tip = F.col("tip_amount")
        rates = materialize(
            trips.where(_is_valid_tip(tip))
            .groupBy("payment_type")
            .agg(
                _median(tip / _positive_or_null("fare_amount")).alias("per_dollar"),
                _median(tip / _positive_or_null("trip_distance")).alias("per_mile"),
                _median(tip).alias("per_trip"),
                F.sum(tip).alias("tips_seen"),
                F.count("*").alias("trips_seen"),
            )
        )
        (mean_tip,) = rates.select(F.sum("tips_seen") / F.sum("trips_seen")).first()
        return cls(rates, mean_tip or 0.0)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add a ``predicted_tip`` between 0 and 100 to every trip, even if its inputs are null."""
        estimate = F.coalesce(
            F.col("per_dollar") * _positive_or_null("fare_amount"),
            F.col("per_mile") * _positive_or_null("trip_distance"),
            "per_trip",
            F.lit(self.mean_tip),
        )
        with_rates = join_null_safe(trips, self.rates, ["payment_type"], "left")
        predicted_tip = F.least(estimate, F.lit(_MAX_TIP))
        return with_rates.select(*trips.columns, predicted_tip.alias("predicted_tip"))


def evaluate_on_holdout(trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on trips before the cutoff, score the rest, and log MAE against a mean baseline."""
    model = TipModel.fit(trips.where(F.col(DROPOFF) < clock.timestamp_literal(cutoff)))
    scored = model.predict(
        trips.where(F.col(DROPOFF) >= clock.timestamp_literal(cutoff))
    ).select(
        *pair_columns(),
        clock.truncate_to_ms(DROPOFF).alias("dropoff_time"),
        finite("tip_amount").alias("tip_amount"),
        "predicted_tip",
    )
    labelled = scored.where(_is_valid_tip(F.col("tip_amount")))
    report_errors(
        labelled, absolute_error, "tip_amount", "predicted_tip", F.lit(model.mean_tip)
    )
    return scored


def impute_streak_tips(
    trips: DataFrame, model: TipModel, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Return streaks with missing tips, summing recorded and imputed tips as ``estimated_tips``."""
    imputed_tip = F.coalesce(finite("tip_amount"), "predicted_tip").alias(
        "estimated_tips"
    )
    spans = to_trip_spans(model.predict(trips), imputed_tip)
    streaks = merge_spans(spans, gap, totals={**TRIP_TOTALS, "estimated_tips": F.sum})
    missing_tips = F.col("trip_rows") - F.col("tip_count")
    return streaks.where(missing_tips > 0).select(
        *PAIR_KEYS,
        *streak_bounds(gap),
        missing_tips.alias("missing_tips"),
        "total_tips",
        "estimated_tips",
    )


def _is_valid_tip(tip: Column) -> Column:
    return tip.between(0, _MAX_TIP)


def _positive_or_null(name: str) -> Column:
    return F.when(finite(name) > 0, F.col(name))


def _median(values: Column) -> Column:
    return F.percentile_approx(values, 0.5, _MEDIAN_ACCURACY)
