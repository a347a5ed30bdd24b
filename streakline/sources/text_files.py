"""Read gzip or plain text files as rows of ``file_name``, ``line_no`` and ``line_text``.

Gzip is not splittable, so each file is decompressed by a single task. For parallel decompression,
a large file can be delivered in consecutive parts: ``file_name=<name>/first_line=<number>/*.gz``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakline.operators.frames import ensure_min_parallelism
from streakline.storage.scratch import Materializer, materialize

_LINES_PER_UNPACKED_FILE = 250_000
# Matches a part's path. Groups: logical file folder, logical file name, the part's first line number.
_PART_PATH_PATTERN = r"(?s)\A(.*/file_name=([^/]*))/first_line=(-?\d+)/[^/]*\z"
# Placeholder that Spark writes in a partition folder name for an empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(
    spark: SparkSession, paths: Sequence[str], materializer: Materializer = materialize
) -> DataFrame:
    """Read numbered lines from ``paths``, which may be files, folders or glob patterns.

    The read tasks only decompress into a splittable scratch table, so parsing can then use every
    core. Files are identified by their base names, which must therefore be unique.
    """
    text_df = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    raw_lines = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line_text"),
    )
    lines = materializer(raw_lines, maxRecordsPerFile=_LINES_PER_UNPACKED_FILE)
    joined_df = ensure_min_parallelism(lines, "id").join(
        materializer(_compute_block_offsets(lines)), ["path", "block"]
    )
    return joined_df.select(
        "file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line_text"
    )


def extract_file_name(path: Column) -> Column:
    """Extract the logical file name from the path of a whole file or one of its parts."""
    partition_value = F.replace(
        _percent_decode(F.regexp_extract(path, _PART_PATH_PATTERN, 2)),
        F.lit(_HIVE_DEFAULT_PARTITION),
    )
    return F.when(path.rlike(_PART_PATH_PATTERN), partition_value).otherwise(
        F.substring_index(path, "/", -1)
    )


def extract_logical_file_path(path: Column) -> Column:
    """Return the ``file_name=<name>`` folder for a part, or the path unchanged for a whole file."""
    return F.regexp_replace(path, _PART_PATH_PATTERN, "$1")


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes. Plus signs are preserved, since they do not mean spaces in a path."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute the offset (``shift``) from row ID to line number for each file block.

    A block is the file split read by a single task, so its IDs are consecutive.
    """
    path = _percent_decode(F.col("path"))
    first_line = F.coalesce(
        F.regexp_extract(path, _PART_PATH_PATTERN, 3).try_cast("bigint"), F.lit(1)
    )
    blocks = (
        lines.groupBy("path", "block")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("lines"))
        .withColumns({"file_name": extract_file_name(path), "first_line": first_line})
    )
    running_window = Window.partitionBy("file_name", "first_line").orderBy(
        "path", "block"
    )
    lines_before = F.sum("lines").over(running_window) - F.col("lines")
    offset = F.col("first_line") + lines_before - F.col("first_id")
    duplicate_name_error = F.raise_error(
        F.format_string("two input files are both named %s", "file_name")
    )
    validated_offset = F.when(
        F.col("path") == F.min("path").over(running_window), offset
    ).otherwise(duplicate_name_error)
    return blocks.select("path", "block", "file_name", validated_offset.alias("shift"))
