"""JSON serialization and deserialization of trip and streak messages."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import evaluate_once
from streakline.operators.trips import with_trip_columns
from streakline.schema import STREAK_COLUMNS, STREAK_SCHEMA, TRIP_COLUMNS, TRIP_FIELDS

_SENTINEL = f"seal{secrets.token_hex(8)}"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "error",
}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_STREAK_JSON_OPTIONS = {
    **_KEEP_NULLS_OPTIONS,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}


def encode_trip() -> Column:
    """Serialize the seven trip columns as a JSON message.

    Timestamps include milliseconds only when nonzero, and null fields are preserved.
    """

    def encode_field(field: str) -> Column:
        value = F.col(field.lower())
        return clock.to_text(value) if TRIP_FIELDS[field] == "timestamp_ntz" else value

    return F.to_json(
        F.struct(*(encode_field(field).alias(field) for field in TRIP_FIELDS)),
        _KEEP_NULLS_OPTIONS,
    )


def parse_payloads(
    messages: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse each payload into ``document``: a struct of string ``fields``, or a map of all fields.

    The result is null unless the payload is exactly one JSON object. On its own, ``from_json``
    ignores trailing content and returns partial results for malformed objects. The payload is
    therefore parsed as the first of two items in an envelope that records any parse error. The
    envelope's key and last item use a random sentinel, so no payload can close or reopen it.
    """
    fields_ddl = ", ".join(f"{field}: string" for field in [*(fields or []), _SENTINEL])
    schema = "map<string, string>" if fields is None else f"struct<{fields_ddl}>"
    payload = F.when(~_has_unsupported_infinity(F.col("payload")), F.col("payload"))
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), payload, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    parsed = F.from_json(
        envelope, f"{_SENTINEL} array<{schema}>, error string", _STRICT_JSON_OPTIONS
    )
    items = F.col("_parsed")[_SENTINEL]
    is_valid_envelope = (F.size(items) == 2) & F.get(items, 1)[_SENTINEL].isNotNull()
    return (
        messages.withColumn("_parsed", evaluate_once(parsed))
        .withColumn(
            "document",
            F.when(F.isnull("_parsed.error") & is_valid_envelope, F.get(items, 0)),
        )
        .drop("_parsed")
    )


def _has_unsupported_infinity(payload: Column) -> Column:
    """Check for an unquoted ``+INF``, ``-INF`` or ``+Infinity``, which Spark would accept."""
    unquoted_text = F.regexp_replace(payload, _JSON_STRING_PATTERN, "")
    return (payload.contains("INF") | payload.contains("+I")) & unquoted_text.rlike(
        r"INF|\+I"
    )


def parse_trip_messages(
    messages: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Add the trip ``columns``, and flag payloads that are not JSON objects as ``is_malformed``.

    Values are parsed as strings and then cast. A typed schema would reject 1.0 for an integer,
    which is how producers serialize integers from a column containing nulls.
    """
    fields = [field for field in TRIP_FIELDS if field.lower() in columns]
    document = F.col("document")
    raw_values = {field: document[field] for field in fields}
    parsed = with_trip_columns(parse_payloads(messages, fields), raw_values)
    return parsed.withColumn("is_malformed", document.isNull()).drop("document")


def decode_trips(
    messages: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Add the trip ``columns`` and drop messages whose payload is not a single JSON object.

    Missing or invalid fields become null without affecting the rest of the trip. Supports batch
    and streaming input. Spark cannot prune this parse, so request only the columns you need.
    """
    return (
        parse_trip_messages(messages, columns)
        .where(~F.col("is_malformed"))
        .drop("is_malformed")
    )


def encode_streaks(streaks: DataFrame) -> DataFrame:
    """Serialize each streak as a JSON ``payload`` with the ten streak columns as keys."""
    return streaks.select(
        F.to_json(F.struct(*STREAK_COLUMNS), _STREAK_JSON_OPTIONS).alias("payload")
    )


def decode_streaks(messages: DataFrame) -> DataFrame:
    """Parse result messages into the ten streak columns, keeping the raw payload as ``message``."""
    streak = F.from_json("payload", STREAK_SCHEMA, _STREAK_JSON_OPTIONS)
    parsed = messages.withColumn("streak", evaluate_once(streak))
    return parsed.select("streak.*", F.col("payload").alias("message"))
