"""General helpers for column expressions and window frames."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bigint(value: int | None) -> Column:
    """Create a ``bigint`` literal from a Python integer or None."""
    return F.lit(value).cast("bigint")


def constant_array(
    values: Iterable[float | None], element_type: str = "bigint"
) -> Column:
    """Create a constant array, avoiding the per-element expression and JVM call of ``F.lit``."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression in a single-row generator. Use at most once per ``select``.

    The optimizer inlines a plain column into every filter that references it. It cannot push such
    a filter below a generator, so an expensive parse runs only once per row.
    """
    return F.explode(F.array(expression))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Return a full-partition frame, evaluated in the same pass as the window's other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
