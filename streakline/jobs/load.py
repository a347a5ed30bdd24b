"""Load trip files into a typed table partitioned by drop-off date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.operators.trips import dropoff_date
from streakline.schema import TRIP_COLUMNS, TRIP_SCHEMA
from streakline.sources.trip_files import TripFiles, new_report_path
from streakline.storage.keyed_table import KeyedTable
from streakline.storage.scratch import scratch_scope
from streakline.storage.tables import BatchId

_FILE_AND_DAY = ("file_name", "dropoff_date")


def open_trip_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the trip table, keyed by ``file_name`` and ``dropoff_date``."""
    schema = f"file_name string, {TRIP_SCHEMA}, dropoff_date date"
    partition_key = F.coalesce(F.col("dropoff_date").cast("string"), F.lit("unknown"))
    return KeyedTable(spark, path, schema, _FILE_AND_DAY, partition_key)


def load_files(
    files: TripFiles, table: KeyedTable, problems_path: str | None = None
) -> None:
    """Load trips, replacing any rows previously loaded from files with the same names.

    Only rows from these files are written. A rejected file's existing rows are preserved. Rejected
    files and lines are reported at ``problems_path``, or under the table directory by default.
    """
    with scratch_scope(files.lines.sparkSession) as materialize_temp:
        parsed = files.parse(materialize_temp)
        parsed.report_problems(problems_path or new_report_path(table.path))
        trips = parsed.trips().select("file_name", *TRIP_COLUMNS, dropoff_date())
        superseded = table.read().join(files.accepted_names(), "file_name", "left_semi")
        superseded_keys = superseded.select(*_FILE_AND_DAY).distinct()
        table.revise(
            _rebalance_by_date(trips), BatchId.unique(), deleted=superseded_keys
        )


def summarize_by_file_and_day(table: KeyedTable) -> DataFrame:
    """Aggregate the trip table by source file and drop-off date."""
    groups = table.read().groupBy("file_name", "dropoff_date")
    return groups.agg(
        F.count("*").alias("trip_rows"),
        F.sum("passenger_count").alias("total_passengers"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("tip_amount").alias("total_tips"),
    )


def _rebalance_by_date(trips: DataFrame) -> DataFrame:
    """Rebalance by drop-off date to avoid small files; Spark splits skewed partitions."""
    return trips.hint("rebalance", "dropoff_date")
