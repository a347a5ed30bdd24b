"""Data quality checks to run on incoming trip files before loading them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions.csv_fields import unquote
from streakline.functions.values import is_bigint, is_number
from streakline.operators.messages import encode_trip
from streakline.sources.trip_files import TripFiles

_MISSING_TEXTS = ("", "NaN")


def summarize_files(files: TripFiles) -> DataFrame:
    """Summarize each file's row count, columns, missing required columns and malformed lines."""
    is_short_line = F.isnull("defect") & (F.size("fields") < F.col("column_count"))
    line_counts = (
        files.records()
        .groupBy("file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_short_line).alias("short_lines"),
            F.count("defect").alias("rejected_lines"),
        )
    )
    return (
        files.headers.join(line_counts, "file_name", "left")
        .select(
            "file_name",
            "row_count",
            "column_count",
            F.array_join("columns", ",").alias("column_names"),
            F.array_join("missing", ",").alias("missing_columns"),
            "short_lines",
            "rejected_lines",
        )
        .fillna(0)
    )


def infer_column_types(files: TripFiles) -> DataFrame:
    """Infer the type of each column in each file from all its values, and count missing values.

    As in pandas, integer columns with missing values are inferred as ``double``. Empty and ``NaN``
    values count as missing.
    """
    text = F.col("text")
    value_type = (
        F.when(text.isin(*_MISSING_TEXTS), "missing")
        .when(~is_number(text), "string")
        .when(is_bigint(text), "bigint")
        .otherwise("double")
    )
    cells = (
        files.records()
        .where(F.isnull("defect"))
        .select("file_name", F.posexplode("fields").alias("position", "field"))
        .withColumn("text", F.trim(unquote(F.col("field"))))
        .withColumn("kind", value_type)
    )
    type_counts = cells.groupBy("file_name", "position").agg(
        F.count("*").alias("cells"),
        F.count_if(F.col("kind") != "missing").alias("value_count"),
        F.count_if(F.col("kind") == "string").alias("strings"),
        F.count_if(F.col("kind") == "bigint").alias("integers"),
    )

    column_names = F.posexplode("columns").alias("position", "column_name")
    header_columns = files.headers.select("file_name", column_names)
    # Every line has a first field, so the maximum cell count equals the file's line count.
    line_count = F.max("cells").over(Window.partitionBy("file_name"))
    inferred_type = (
        F.when((line_count > 0) & (F.col("integers") == line_count), "bigint")
        .when(F.col("strings") == 0, "double")
        .otherwise("string")
    )
    return (
        header_columns.join(type_counts, ["file_name", "position"], "left")
        .fillna(0)
        .select(
            "file_name",
            (F.col("position") + 1).alias("column_position"),
            "column_name",
            inferred_type.alias("inferred_type"),
            "value_count",
            (line_count - F.col("value_count")).alias("missing_count"),
        )
    )


def preview_files(files: TripFiles, count: int = 5) -> DataFrame:
    """Return the first ``count`` trips per file, with a sample JSON message for the first one."""
    sample_json = F.when(F.col("place") == 1, encode_trip())
    return files.head(count).withColumn("sample_json", sample_json).drop("place")
