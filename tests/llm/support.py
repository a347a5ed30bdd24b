"""Helpers for building small test corpora. All texts, URLs and vectors are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streakline.llm.tables import CORPUS_SCHEMAS
from tests.support import assert_same_rows

TEXT_SCHEMA = "doc_id bigint, text string"

# Texts that tend to break splitting, counting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  two  WORDS \n",
    "Ünï ÇÖDE 日本語 😀😀 and wide\u0085spaces\x1f\x00",
    "it's  <|endoftext|> \n\n x y 12'll",
    "\n\nblank\n\n\nlines\n",
    "z" * 5000,
]

_SYLLABLES = [
    "an",
    "be",
    "cho",
    "dü",
    "el",
    "fa",
    "gri",
    "hu",
    "ké",
    "lo",
    "mi",
    "ne",
    "os",
    "ru",
]


def words(rng: random.Random, num_words: int) -> list[str]:
    """Generate synthetic words from random syllables."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences with ``num_words`` synthetic words in total."""
    lengths = (min(9, num_words - start) for start in range(0, num_words, 9))
    sentences = (" ".join(words(rng, length)).capitalize() for length in lengths)
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, padding short rows with nulls."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("clash")))


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each corpus table round-robin across two Parquet files. Omitted tables are empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in (0, 1):
            rows = tables.get(name, [])[part::2]
            pq.write_table(
                _to_arrow_table(rows, schema),
                data_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(data_dir)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def assert_matches_corpus_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def find_connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {id_: {id_} for id_ in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {id_: min(component) for id_, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
