"""Predefined audit queries over the tables in a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from streakline.audits import archive, files, lateness, messages
from streakline.operators.messages import decode_trips, encode_trip
from streakline.operators.trips import project_trips
from streakline.schema import DEFAULT_DELAY, DEFAULT_GAP
from streakline.sources.tables import load_messages, load_table, load_trips
from streakline.sources.trip_files import load_archived_files


def trip_file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's row count, columns, missing required columns and malformed lines."""
    return files.summarize_files(load_archived_files(spark, data_dir))


def trip_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all values, to detect unexpected schemas."""
    return files.infer_column_types(load_archived_files(spark, data_dir))


def trip_file_head(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview each file's first trips (five by default), with a sample message for the first."""
    return files.preview_files(load_archived_files(spark, data_dir), count)


def trip_file_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refused file and rejected line with its reason, for the depots to repair."""
    return load_archived_files(spark, data_dir).problems()


def encode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived trip with its serialized JSON message for the trip topic."""
    return project_trips(load_trips(spark, data_dir)).withColumn(
        "message", encode_trip()
    )


def decode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's trips permissively and log how many messages are not JSON objects."""
    return messages.decode_and_count_skipped(load_messages(spark, data_dir))


def message_field_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the absent, empty and unparseable values that permissive decoding hides, per field."""
    return messages.profile_message_fields(load_messages(spark, data_dir))


def message_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each top-level JSON key's frequency and first occurrence, to detect schema drift."""
    return messages.profile_key_drift(load_messages(spark, data_dir))


def publish_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct publisher progress from the topic at every 10,000th message and the last one."""
    return messages.compute_publish_progress(
        load_table(spark, data_dir, "trip_messages")
    )


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic against the files, counting matched, missing and extra trips per day."""
    topic_trips = decode_trips(load_messages(spark, data_dir))
    return messages.reconcile(load_archived_files(spark, data_dir).trips(), topic_trips)


def late_messages(
    spark: SparkSession, data_dir: str, delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """List the late trips that the streak stream drops, with their lateness, for recovery."""
    return lateness.find_late_trips(load_messages(spark, data_dir), delay)


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips dropped at each watermark delay from zero to one day, to tune the delay."""
    return lateness.sweep_delays(load_messages(spark, data_dir))


def watermark_jumps(
    spark: SparkSession, data_dir: str, delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Find the messages that made other trips late, to identify meters whose clocks run ahead."""
    return lateness.find_watermark_jumps(load_messages(spark, data_dir), delay)


def late_data_impact(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = DEFAULT_GAP,
    delay: timedelta = DEFAULT_DELAY,
) -> DataFrame:
    """Compare streaks with and without late trips, to find those the stream shortens or splits."""
    return lateness.compare_without_late_trips(
        load_messages(spark, data_dir), gap, delay
    )


def daily_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile daily delivery lag to the topic, to distinguish network latency from clock skew."""
    return lateness.profile_delivery_lag(load_messages(spark, data_dir))


def daily_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily passenger, distance and tip statistics, to detect data gaps and drift."""
    return archive.profile_by_day(load_trips(spark, data_dir))


def approx_trips_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of a very large archive cheaply, using approximate quantiles."""
    return archive.estimate_profile(load_trips(spark, data_dir))


def approx_active_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct zone pairs per day and per trailing week, for sizing the streak job."""
    return archive.estimate_active_pairs(load_trips(spark, data_dir))
