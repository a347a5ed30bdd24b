"""Readers for the Parquet tables in a data directory. Each ``<name>.parquet`` is a file or folder."""

from pyspark.sql import DataFrame, SparkSession

from streakline.operators.frames import ensure_min_parallelism
from streakline.schema import LANDING_SCHEMA, LINE_SCHEMA, MESSAGE_SCHEMA, TRIP_SCHEMA
from streakline.storage.folders import is_file

TABLE_SCHEMAS = {
    "trips": (
        f"{TRIP_SCHEMA}, vendor_code string, payment_type string, fare_amount double,"
        " total_amount double, remark string"
    ),
    "late_trips": f"delivered_on date, {TRIP_SCHEMA}",
    "trip_csv_lines": LINE_SCHEMA,
    "trip_messages": MESSAGE_SCHEMA,
    "zones": "location_id bigint, zone_name string, district string",
    "landing_events": LANDING_SCHEMA,
}

_BATCH_BYTES_PER_CORE = 256 * 2**20
# By default a file stream silently skips files over a week older than the newest it has seen.
_ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "10000000d"}
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip archive."""
    return load_table(spark, data_dir, "trips")


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup table."""
    return load_table(spark, data_dir, "zones")


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived trip messages with enough partitions to decode them in parallel."""
    return ensure_min_parallelism(
        load_table(spark, data_dir, "trip_messages"), "msg_offset"
    )


def batch_bytes(spark: SparkSession) -> int:
    """Return the default input size of a micro-batch, in bytes."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or a growing folder of Parquet files, oldest file first.

    Each micro-batch reads ``files_per_batch`` files, or about 256 MB per core by default, so a large
    backlog is processed and checkpointed incrementally.
    """
    reader = spark.readStream.schema(schema).options(**_ALL_FILES_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", batch_bytes(spark))
    return reader.parquet(_to_stream_path(spark, path))


def stream_file_listing(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` and ``length`` of each new file under ``path`` without opening it."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .options(**_ALL_FILES_OPTIONS)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(_to_stream_path(spark, path)).select("path", "length")


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob pattern, since file streams reject plain file paths."""
    parent, slash, name = path.rpartition("/")
    return f"{parent}{slash}{{{name}}}" if is_file(spark, path) else path
