"""Model evaluation on a time-based holdout of the trip archive."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakline.functions.columns import ColumnOrName, as_column

log = logging.getLogger(__name__)


class Errors(NamedTuple):
    """Mean errors of a model and its baseline; None if there are no rows to evaluate."""

    model: float | None
    baseline: float | None


def absolute_error(difference: Column) -> Column:
    """Return the absolute error (L1 loss), which the median minimises."""
    return F.abs(difference)


def squared_error(difference: Column) -> Column:
    """Return the squared error (L2 loss), which the mean minimises."""
    return difference * difference


def report_errors(
    scored: DataFrame,
    loss: Callable[[Column], Column],
    label_col: str,
    prediction_col: str,
    baseline: ColumnOrName,
) -> Errors:
    """Log and return the mean ``loss`` of the prediction and of the baseline."""
    label = F.col(label_col).cast("double")
    mean_losses = (
        F.avg(loss(label - as_column(column))) for column in (prediction_col, baseline)
    )
    errors = Errors(*scored.select(*mean_losses).first())
    log.info(
        "mean %s of %s: %s; of the baseline: %s", loss.__name__, prediction_col, *errors
    )
    return errors
