"""Trip topic audits: decoding, field quality, schema drift, publish progress and reconciliation.

Each ``messages`` argument holds the rows of a topic, in any order.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.operators.lateness import number_by_offset
from streakline.operators.messages import decode_trips, parse_payloads
from streakline.operators.trips import dropoff_date, with_trip_columns
from streakline.schema import TRIP_COLUMNS, TRIP_FIELDS

log = logging.getLogger(__name__)

# Strings treated as empty. Spark returns an unquoted NaN as the string "NaN", including the quotes.
_EMPTY_TEXTS = ("", "NaN", '"NaN"')


def decode_and_count_skipped(messages: DataFrame) -> DataFrame:
    """Decode each JSON object into ``msg_offset`` and the seven trip columns.

    Logs the number of messages skipped because they are not JSON objects.
    """
    skipped_count = (
        parse_payloads(messages, fields=[]).where(F.isnull("document")).count()
    )
    log.info("skipped %d messages that are no JSON object", skipped_count)
    return decode_trips(messages).select("msg_offset", *TRIP_COLUMNS)


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Count the JSON objects in which each trip field is absent, empty, unparseable or valid."""
    # Parsed maps retain duplicate keys. Search in reverse to get the last value, as decoding does.
    entries = _parse_json_objects(messages).select(
        F.reverse(F.map_keys("document")).alias("keys"),
        F.reverse(F.map_values("document")).alias("texts"),
    )
    indexed_entries = entries.withColumns(
        {
            f"index_{field}": F.array_position("keys", field).cast("int") - 1
            for field in TRIP_FIELDS
        }
    )
    raw_values = {field: F.get("texts", f"index_{field}") for field in TRIP_FIELDS}

    def count_by_status(field: str) -> Column:
        is_absent = F.col(f"index_{field}") < 0
        is_empty = raw_values[field].isNull() | F.trim(raw_values[field]).isin(
            *_EMPTY_TEXTS
        )
        return F.struct(
            F.lit(field).alias("field_name"),
            F.count_if(is_absent).alias("absent_count"),
            F.count_if(is_empty & ~is_absent).alias("empty_count"),
            F.count_if(~is_empty & F.isnull(field.lower())).alias("unreadable_count"),
            F.count(field.lower()).alias("readable_count"),
        )

    counts = F.array(*map(count_by_status, TRIP_FIELDS)).alias("per_field")
    return (
        with_trip_columns(indexed_entries, raw_values)
        .agg(counts)
        .select(F.inline("per_field"))
    )


def profile_key_drift(messages: DataFrame) -> DataFrame:
    """Return the message count and the first and last occurrence of each top-level JSON key."""
    keys = F.explode(F.array_distinct(F.map_keys("document")))
    return (
        _parse_json_objects(messages)
        .withColumn("json_key", keys)
        .groupBy("json_key")
        .agg(
            F.count("*").alias("message_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("appended_at").alias("first_seen"),
        )
        .withColumn("is_expected", F.col("json_key").isin(*TRIP_FIELDS))
    )


def compute_publish_progress(
    messages: DataFrame, report_interval: int = 10_000
) -> DataFrame:
    """Compute percent complete, elapsed time and throughput.

    Returns one row every ``report_interval`` messages and always includes the last message.
    """
    metadata = messages.select("msg_offset", "appended_at")
    run_stats = F.struct(
        F.count("*").alias("messages"),
        F.min_by("appended_at", "msg_offset").alias("began"),
    )
    numbered_messages = number_by_offset(metadata, "records_sent")
    sent_count = F.col("records_sent")
    total_count = F.col("run.messages")
    elapsed = clock.seconds_between("run.began", "appended_at")
    return (
        numbered_messages.withColumn("run", metadata.select(run_stats).scalar())
        .where((sent_count % report_interval == 0) | (sent_count == total_count))
        .select(
            sent_count,
            "msg_offset",
            (100.0 * sent_count / total_count).alias("percent_done"),
            clock.to_iso_text("appended_at").alias("appended_iso"),
            elapsed.alias("elapsed_seconds"),
            F.when(elapsed > 0, sent_count / elapsed).alias("records_per_second"),
        )
    )


def reconcile(file_trips: DataFrame, topic_trips: DataFrame) -> DataFrame:
    """Reconcile file and topic trip counts per drop-off date, matching on all seven trip columns.

    Both sources are counted in one aggregation, which avoids join fan-out on duplicate trips.
    """
    tagged_trips = file_trips.select(
        *TRIP_COLUMNS, F.lit(True).alias("in_file")
    ).unionByName(topic_trips.select(*TRIP_COLUMNS, F.lit(False).alias("in_file")))
    trip_counts = tagged_trips.groupBy(*TRIP_COLUMNS).agg(
        F.count_if("in_file").alias("filed"),
        F.count_if(~F.col("in_file")).alias("sent"),
    )
    file_total = F.sum("filed")
    topic_total = F.sum("sent")
    matched = F.sum(F.least("filed", "sent"))
    return trip_counts.groupBy(dropoff_date()).agg(
        file_total.alias("file_trips"),
        topic_total.alias("topic_trips"),
        matched.alias("matched_trips"),
        (file_total - matched).alias("missing_trips"),
        (topic_total - matched).alias("surplus_trips"),
    )


def _parse_json_objects(messages: DataFrame) -> DataFrame:
    """Return messages that are a single JSON object, with all top-level fields in ``document``."""
    return parse_payloads(messages).where(F.isnotnull("document"))
