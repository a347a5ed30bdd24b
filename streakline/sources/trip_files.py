"""Parse the depots' CSV files into trips.

Column order varies by file, so Spark's CSV reader, which applies one schema to all files by
position, would misalign columns. Instead, each file's header is reduced to field positions and
joined to its lines, so parsing stays distributed regardless of the size of any one file.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from streakline.functions.columns import ColumnOrName, evaluate_once
from streakline.functions.csv_fields import split_fields, unquote
from streakline.functions.values import is_blank
from streakline.operators.frames import ensure_min_parallelism
from streakline.operators.trips import with_trip_columns
from streakline.schema import TRIP_COLUMNS, TRIP_FIELDS
from streakline.sources.tables import load_table
from streakline.sources.text_files import read_lines
from streakline.storage.folders import unique_name
from streakline.storage.scratch import Materializer, materialize, store

log = logging.getLogger(__name__)

_BYTE_ORDER_MARK = "\ufeff"


class ProblemCounts(NamedTuple):
    """Counts of rejected files and lines in a delivery."""

    refused_files: int
    rejected_lines: int


@dataclass(frozen=True)
class ParsedFiles:
    """Materialized parse results: the ``records`` of accepted files and the ``headers`` of all files."""

    records: DataFrame
    headers: DataFrame
    trip_count: int

    def trips(self) -> DataFrame:
        """Return ``file_name``, ``line_no`` and the seven trip columns for every valid line."""
        return self.records.where(F.isnull("defect")).select(
            "file_name", "line_no", *TRIP_COLUMNS
        )

    def report_problems(self, path: str | None) -> ProblemCounts:
        """Keep every refused file and rejected line in a new table at ``path``, and log where.

        Refused files are logged too. Without a path, so is every rejected line.
        """
        problems = _build_problem_report(self.records, self.headers)
        problems = store(problems, path) if path else problems
        is_rejected_file = F.isnull("line_no")
        counts = ProblemCounts(
            *problems.select(F.count_if(is_rejected_file), F.count("line_no")).first()
        )
        if any(counts):
            log.warning(
                "%d files refused, %d lines rejected; see %s", *counts, path or "below"
            )
            problems_to_log = (
                problems.where(is_rejected_file).coalesce(1) if path else problems
            )
            for file_name, line_no, problem in problems_to_log.drop(
                "line_text"
            ).toLocalIterator():
                prefix = "refused" if line_no is None else f"rejected line {line_no} of"
                log.warning("%s %s: %s", prefix, file_name, problem)
        return counts


@dataclass(frozen=True)
class TripFiles:
    """A set of CSV files: their numbered ``lines``, and one row of ``headers`` per file.

    A file's first line is its header. A file missing any of the seven trip fields is rejected
    entirely. Blank lines are skipped, lines with extra fields or malformed quoting are rejected,
    and short lines are padded with nulls. Leading byte-order marks and a trailing carriage return
    are stripped from each line.
    """

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        materializer: Materializer = materialize,
    ) -> Self:
        """Read the gzip or plain CSV files at ``paths`` into tables stored by ``materializer``."""
        return cls.from_lines(read_lines(spark, paths, materializer), materializer)

    @classmethod
    def from_lines(
        cls, lines: DataFrame, materializer: Materializer = materialize
    ) -> Self:
        """Build an instance from rows of ``file_name``, ``line_no`` and ``line_text``."""
        # Materialize the headers so that Spark broadcasts them only if they are small enough.
        return cls(
            _strip_bom_and_cr(lines), materializer(_read_headers(lines, materializer))
        )

    def only(self, *file_names: str) -> Self:
        """Filter to the files with the given names."""
        is_selected = F.col("file_name").isin(*file_names)
        return type(self)(
            self.lines.where(is_selected), self.headers.where(is_selected)
        )

    def accepted_names(self) -> DataFrame:
        """Return the ``file_name`` of every accepted file."""
        return self.headers.where("is_accepted").select("file_name")

    def data_lines(self) -> DataFrame:
        """Return the non-blank lines after each header, joined with their file's column layout."""
        with_layout = self.lines.join(
            self.headers.drop("columns", "missing"), "file_name"
        )
        return with_layout.where(
            (F.col("line_no") > F.col("header_line")) & ~is_blank("line_text")
        )

    def records(self) -> DataFrame:
        """Return the data lines with their still-quoted ``fields`` and any parse error in ``defect``."""
        fields = evaluate_once(split_fields(F.col("line_text")))
        defect = F.when(F.isnull("fields"), "broken quoting").when(
            F.size("fields") > F.col("column_count"), "more fields than the header"
        )
        return (
            self.data_lines().withColumn("fields", fields).withColumn("defect", defect)
        )

    def trips(self) -> DataFrame:
        """Return ``file_name``, ``line_no`` and the seven trip columns for every valid line."""
        return _records_to_trips(self._usable_records())

    def head(self, limit: int) -> DataFrame:
        """Return the first ``limit`` trips of each file, with a 1-based row number in ``place``.

        Spark also applies the limit before the shuffle, so a large file is never shuffled in full.
        """
        row_number = F.row_number().over(
            Window.partitionBy("file_name").orderBy("line_no")
        )
        ranked_df = self._usable_records().withColumn("place", row_number)
        return _records_to_trips(ranked_df.where(F.col("place") <= limit), "place")

    def problems(self) -> DataFrame:
        """The ``problem`` of each rejected line and, with a null ``line_no``, each refused file."""
        return _build_problem_report(self.records().where("is_accepted"), self.headers)

    def parse(self, materializer: Materializer) -> ParsedFiles:
        """Parse and materialize every line once, for jobs that need both trips and problems."""
        rejected_text = F.when(F.isnotnull("defect"), F.col("line_text")).alias(
            "line_text"
        )
        parsed_df = _records_to_trips(
            self.records().where("is_accepted"), "defect", rejected_text
        )
        observation = Observation()
        materialized_df = materializer(
            parsed_df.observe(
                observation, F.count_if(F.isnull("defect")).alias("trips")
            )
        )
        return ParsedFiles(materialized_df, self.headers, observation.get["trips"])

    def _usable_records(self) -> DataFrame:
        return self.records().where(F.col("is_accepted") & F.isnull("defect"))


def load_archived_files(spark: SparkSession, data_dir: str) -> TripFiles:
    """Load the CSV files stored as decompressed lines in the ``trip_csv_lines`` table."""
    files = TripFiles.from_lines(load_table(spark, data_dir, "trip_csv_lines"))
    return TripFiles(
        ensure_min_parallelism(files.lines, "file_name", "line_no"), files.headers
    )


def new_report_path(folder: str) -> str:
    """Return a unique problem report path inside a topic or table, hidden from its readers."""
    return f"{folder}/_problems/{unique_name('report')}"


def _read_headers(lines: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each file's ``columns``, trip field ``positions`` and ``missing`` trip fields.

    Headers are located by line number alone, because aggregating the text would sort all lines.
    """
    min_line_numbers = materializer(
        lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    )
    header_lines = _strip_bom_and_cr(
        lines.join(min_line_numbers, ["file_name", "line_no"], "semi")
    )
    header_lines = header_lines.distinct().toDF("file_name", "header_line", "header")
    column_names = F.when(
        ~is_blank("header"), F.transform(split_fields(F.col("header")), unquote)
    )
    required = F.lit(list(TRIP_FIELDS))
    positions = F.transform(
        required, lambda name: F.array_position("columns", name) - 1
    )
    missing = F.array_except(required, "columns")
    return header_lines.withColumn(
        "columns", F.coalesce(column_names, F.array())
    ).select(
        "file_name",
        "header_line",
        "columns",
        F.size("columns").alias("column_count"),
        positions.cast("array<int>").alias("positions"),
        missing.alias("missing"),
        (F.size(missing) == 0).alias("is_accepted"),
    )


def _strip_bom_and_cr(lines: DataFrame) -> DataFrame:
    line = F.col("line_text")
    without_bom = F.when(
        line.startswith(_BYTE_ORDER_MARK), F.ltrim(line, F.lit(_BYTE_ORDER_MARK))
    )
    without_cr = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
    return lines.withColumn("line_text", without_bom.otherwise(line)).select(
        "file_name", "line_no", without_cr.otherwise(line).alias("line_text")
    )


def _build_problem_report(records: DataFrame, headers: DataFrame) -> DataFrame:
    rejected_records = records.where(F.isnotnull("defect")).withColumnRenamed(
        "defect", "problem"
    )
    missing_fields_message = F.concat(
        F.lit("lacks "), F.array_join("missing", ", ")
    ).alias("problem")
    file_problems = headers.where(~F.col("is_accepted")).select(
        "file_name", missing_fields_message
    )
    line_problems = rejected_records.select(
        "file_name", "line_no", "problem", "line_text"
    )
    return line_problems.unionByName(file_problems, allowMissingColumns=True)


def _records_to_trips(records: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    raw_values = {
        field: unquote(F.get("fields", F.get("positions", index)))
        for index, field in enumerate(TRIP_FIELDS)
    }
    return with_trip_columns(records, raw_values).select(
        "file_name", "line_no", *TRIP_COLUMNS, *extra_cols
    )
