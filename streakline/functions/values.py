"""Lenient scalar parsers that return null for invalid input instead of raising an error.

Spark's casts accept formats that are invalid in trip data (``1d``, ``0x1p3``, a bare year), so the
format is validated before casting. Leading and trailing spaces are allowed.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from streakline.functions.columns import ColumnOrName, as_column

_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_TIMESTAMP_PATTERN = r"\A *+(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d++)? *+\z"
_MS_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss.SSS")


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.when(F.abs(number) < math.inf, as_column(number))


def whole_int(number: ColumnOrName) -> Column:
    """Cast a double to a 32-bit integer; return null if it is fractional or out of range."""
    number = as_column(number)
    return F.when(number == F.rint(number), number.try_cast("int"))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.isnull(text) | (F.trim(text) == "")


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number, allowing a sign, exponent or form like ``.90``."""
    return text.rlike(_NUMBER_PATTERN)


def is_bigint(text: Column) -> Column:
    """Check whether the text is an optionally signed integer that fits in 64 bits."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def read_number(text: Column) -> Column:
    """Parse a decimal number as a double."""
    return F.when(is_number(text), text.try_cast("double"))


def read_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, truncating fractional seconds to milliseconds."""
    truncated_text = F.substring(F.trim(text), 1, _MS_TIMESTAMP_LENGTH)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), truncated_text.try_cast("timestamp_ntz")
    )
