"""Text sinks that write pipe-delimited rows, prefixed with the insert op code ``+I``."""

import re
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streakline.functions import clock
from streakline.storage.folders import Folder
from streakline.storage.tables import BatchId

_INSERT_OP = "+I"
_COLUMN_SEPARATOR = " | "
_NULL = "NULL"
_HEADER_FILE = "0-header.txt"


class ConsoleSink:
    """Prints a header and then every row to standard output, fetching one partition at a time.

    Output is at-least-once: a batch replayed after a failure is printed again.
    """

    def __init__(self) -> None:
        self._has_header = False

    def append(self, df: DataFrame, batch: BatchId) -> None:
        if not self._has_header:
            print(_format_header(df.columns))
            self._has_header = True
        sys.stdout.writelines(
            f"{line}\n" for (line,) in _lines(df).toLocalIterator(True)
        )
        sys.stdout.flush()


class TextFileSink:
    """Writes console-formatted text files to a directory in parallel, exactly once per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.folder = Folder(spark, path)
        if not self.folder.exists(_HEADER_FILE):
            self.folder.write_text(
                _HEADER_FILE, f"{_format_header(self.schema.names)}\n"
            )

    def append(self, df: DataFrame, batch: BatchId) -> None:
        self.folder.write_once(f"batch={batch}", _lines(df).write.text)

    def read(self) -> DataFrame:
        """Parse each written row into ``op``, its typed columns, and the raw ``printed_line``."""
        text_df = self.spark.read.text(self.folder.path, recursiveFileLookup=True)
        split_df = text_df.where(F.col("value").startswith(_INSERT_OP)).select(
            F.split("value", re.escape(_COLUMN_SEPARATOR)).alias("cells"),
            F.col("value").alias("printed_line"),
        )
        value_columns = (
            F.nullif(F.get("cells", index), F.lit(_NULL))
            .cast(field.dataType)
            .alias(field.name)
            for index, field in enumerate(self.schema, start=1)
        )
        return split_df.select(
            F.get("cells", 0).alias("op"), *value_columns, "printed_line"
        )


def _format_header(names: list[str]) -> str:
    return _COLUMN_SEPARATOR.join(["op", *names])


def _lines(df: DataFrame) -> DataFrame:
    cells = (_format_cell(name, dtype) for name, dtype in df.dtypes)
    return df.select(F.concat_ws(_COLUMN_SEPARATOR, F.lit(_INSERT_OP), *cells))


def _format_cell(name: str, dtype: str) -> Column:
    text = (
        clock.to_ms_text(name)
        if dtype == "timestamp_ntz"
        else F.col(name).cast("string")
    )
    return F.coalesce(text, F.lit(_NULL))
