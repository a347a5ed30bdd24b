"""Exploratory profiling of trip files."""

import logging
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.functions.columns import sum_or_zero
from streakline.operators.messages import encode_trip
from streakline.operators.statistics import STATISTICS, profile
from streakline.schema import NUMERIC_FIELDS, TRIP_COLUMNS
from streakline.sources.trip_files import TripFiles
from streakline.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

_LOG_SAMPLE_TRIPS = 5


def explore(files: TripFiles) -> DataFrame:
    """Log file layouts and sample trips, and return exact statistics for the numeric fields."""
    _log_layouts(files)
    with scratch_scope(files.lines.sparkSession) as materialize_temp:
        parsed = files.parse(materialize_temp)
        trips = parsed.trips().select(*TRIP_COLUMNS)
        log.info("kept %d trips with %d columns", parsed.trip_count, len(trips.columns))
        log.info(
            "column types: %s",
            ", ".join(f"{name} {dtype}" for name, dtype in trips.dtypes),
        )
        _log_file_sizes_by_header(parsed.trips())
        statistics = profile(trips, [], NUMERIC_FIELDS)
        columns = "column_name", "row_count", "value_count", *STATISTICS
        return materialize(statistics.select(*columns))


def _log_layouts(files: TripFiles) -> None:
    """Log row, file and column counts before any filtering, grouped by header."""
    line_counts = files.data_lines().groupBy("file_name").count()
    layouts = (
        files.headers.join(line_counts, "file_name", "left")
        .groupBy("columns")
        .agg(F.count("*").alias("files"), sum_or_zero("count").alias("lines"))
    )
    totals = Counter(rows=0, files=0, layouts=0)
    for columns, file_count, row_count in layouts.toLocalIterator():
        header = ", ".join(columns)
        log.info(
            "%d rows in %d files with %d columns: %s",
            row_count,
            file_count,
            len(columns),
            header,
        )
        totals.update(rows=row_count, files=file_count, layouts=1)
    log.info("in all %(rows)d rows in %(files)d files with %(layouts)d layouts", totals)


def _log_file_sizes_by_header(trips: DataFrame) -> None:
    sample_trips = trips.orderBy("file_name", "line_no").limit(_LOG_SAMPLE_TRIPS)
    sample_rows = sample_trips.select(
        encode_trip().alias("message"), *TRIP_COLUMNS
    ).collect()
    for row_number, (_, *values) in enumerate(sample_rows, start=1):
        log.info("trip %d: %s", row_number, ", ".join(map(str, values)))
    if sample_rows:
        log.info("first trip as a message: %s", sample_rows[0].message)
