"""Normalize and parse the seven trip columns, and enrich trips from the zone lookup table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import ColumnOrName, as_column
from streakline.functions.values import finite, read_number, read_time, whole_int
from streakline.schema import DROPOFF, PICKUP, TRIP_FIELDS

_PARSERS_BY_TYPE = {
    "timestamp_ntz": read_time,
    "int": read_number,
    "double": read_number,
}
_RANGE_CHECKS = {"int": whole_int, "double": finite}


def pair_columns() -> list[Column]:
    """Return a trip's zone ID columns, aliased as the zone pair keys."""
    return [
        F.col("pulocationid").alias("pu_location"),
        F.col("dolocationid").alias("do_location"),
    ]


def dropoff_date() -> Column:
    """Return the ``dropoff_date`` column, derived from the drop-off timestamp."""
    return clock.date_of(DROPOFF).alias("dropoff_date")


def project_trips(trips: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Select the trip columns, truncating times to milliseconds and nulling NaN and infinities."""
    return trips.select(
        clock.truncate_to_ms(PICKUP).alias(PICKUP),
        clock.truncate_to_ms(DROPOFF).alias(DROPOFF),
        "pulocationid",
        "dolocationid",
        "passenger_count",
        finite("trip_distance").alias("trip_distance"),
        finite("tip_amount").alias("tip_amount"),
        *extra_cols,
    )


def with_trip_columns(df: DataFrame, raw_fields: Mapping[str, Column]) -> DataFrame:
    """Parse each string column in ``raw_fields`` and add it as a typed trip column.

    Files and messages share this function, so values are parsed consistently across sources.
    A malformed value becomes null without affecting the row's other columns.
    """
    dtypes = {field.lower(): TRIP_FIELDS[field] for field in raw_fields}
    # Each step refers to its input several times; separate projections evaluate that input once.
    raw_df = df.withColumns(
        {field.lower(): raw_col for field, raw_col in raw_fields.items()}
    )
    parsed_df = raw_df.withColumns(
        {name: _PARSERS_BY_TYPE[dtype](F.col(name)) for name, dtype in dtypes.items()}
    )
    return parsed_df.withColumns(
        {
            name: _RANGE_CHECKS[dtype](name)
            for name, dtype in dtypes.items()
            if dtype in _RANGE_CHECKS
        }
    )


def join_zone_lookup(
    df: DataFrame, zones: DataFrame, zone_col: str, **lookup_cols: ColumnOrName
) -> DataFrame:
    """Left join ``zones`` on ``zone_col``, adding the columns given as ``new_name=column``.

    The added columns are null for unmatched zones. There is no join hint: Spark broadcasts the
    lookup table if it is small enough, and otherwise uses a shuffle join.
    """
    lookup_df = zones.select(
        F.col("location_id").alias(zone_col),
        *(as_column(column).alias(name) for name, column in lookup_cols.items()),
    )
    return df.join(lookup_df, zone_col, "left")
