"""Helpers for building small test datasets and comparing results."""

import gzip
import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from streakline.schema import MESSAGE_SCHEMA, TRIP_FIELDS
from streakline.sources.tables import TABLE_SCHEMAS
from streakline.sources.topics import FolderTopic
from streakline.storage.tables import BatchId

NOON = datetime(2022, 8, 10, 12)
CSV_HEADER = ",".join(TRIP_FIELDS)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(minutes: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, **more)


def trip(
    dropoff, pu=1, do=2, passengers=1, distance=1.0, tip=1.0, pickup=NOON
) -> tuple:
    """Build a trip tuple in ``TRIP_FIELDS`` order."""
    return (pickup, dropoff, pu, do, passengers, distance, tip)


def payload(values: tuple) -> str:
    """Serialize a trip as the JSON payload a producer would send."""
    return json.dumps(dict(zip(TRIP_FIELDS, values)), default=str)


def csv_line(values: tuple) -> str:
    """Format a trip as a CSV line matching ``CSV_HEADER``."""
    return ",".join("" if value is None else str(value) for value in values)


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema string, padding short rows with nulls."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write a data directory, splitting each table across two Parquet files with rows out of order."""
    for name, schema in TABLE_SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in (0, 1):
            rows = tables.get(name, [])[part::2][::-1]
            pq.write_table(
                to_arrow_table(rows, schema), folder / f"{name}.parquet/{part}.parquet"
            )
    return str(folder)


def write_gzip(path: Path, lines: list[str], line_end: str = "\n") -> str:
    """Write a gzip text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(line + line_end for line in lines).encode()))
    return str(path)


def count_written_rows(folder: Path) -> int:
    """Count the rows in all Parquet files under a directory, including superseded files."""
    return sum(pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet"))


def append_messages(topic: FolderTopic, messages: list[tuple]) -> None:
    """Append (offset, timestamp, payload) messages to a topic."""
    topic.append(
        create_dataframe(topic.spark, messages, MESSAGE_SCHEMA), BatchId.unique()
    )


def as_messages(trips: list[tuple], first_offset: int = 0) -> list[tuple]:
    """Convert trips to messages with consecutive offsets."""
    return [
        (offset, NOON, payload(values))
        for offset, values in enumerate(trips, first_offset)
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect a result as a deterministically sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_row_sort_key)


def _row_sort_key(row: tuple) -> list:
    rounded = (
        float(f"{value:.8g}") if isinstance(value, float) else value for value in row
    )
    return [(value is not None, value) for value in rounded]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a float tolerance because summation order can vary."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the reference SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
