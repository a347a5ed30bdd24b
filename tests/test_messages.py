"""Tests for encoding and decoding JSON messages."""

import json
import random
from datetime import datetime

import pytest

from streakline.audits.queries import decode_trip_messages, encode_trip_messages
from streakline.operators.messages import decode_trips, encode_trip
from streakline.operators.sql import ARCHIVE_CTES, TRIP_COLUMNS_SQL
from streakline.schema import MESSAGE_SCHEMA, TRIP_COLUMNS, TRIP_FIELDS, TRIP_SCHEMA
from tests import brute_force
from tests.support import (
    NOON,
    assert_matches_sql,
    at,
    create_dataframe,
    payload,
    collect_sorted_rows,
    trip,
)


def decoded(spark, payloads, columns=TRIP_COLUMNS):
    """Return the decoded values for each payload, or None if the payload is skipped."""
    messages_df = create_dataframe(
        spark, [(n, NOON, text) for n, text in enumerate(payloads)], MESSAGE_SCHEMA
    )
    trips = collect_sorted_rows(
        decode_trips(messages_df, columns).select("msg_offset", *columns)
    )
    values_by_offset = {offset: tuple(values) for offset, *values in trips}
    return [values_by_offset.get(offset) for offset in range(len(payloads))]


def test_passenger_counts_must_be_32_bit_integers(spark):
    expected = {"1.0": 1, '" 2 "': 2, "1e2": 100, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["1.5", "NaN", '"NaN"', "2147483648", "true", '"1\\n"', "[1]"]
    )
    trips = decoded(spark, [f'{{"passenger_count": {text}}}' for text in expected])
    assert [values[4] for values in trips] == list(expected.values())


def test_timestamps_are_validated_and_truncated_to_milliseconds(spark):
    expected = {
        "2022-03-13 02:30:00.9999": datetime(2022, 3, 13, 2, 30, 0, 999_000),
        "0001-01-01 00:00:00": datetime.min,
        "0000-01-01 00:00:00": None,
        "2022-02-29 10:00:00": None,
        "2022-08-10 10:00:60": None,
        "2022-08-10 10:00:00Z": None,
        "2022-8-10 10:00:00": None,
    }
    trips = decoded(
        spark, [json.dumps({"lpep_dropoff_datetime": text}) for text in expected]
    )
    assert [values[1] for values in trips] == list(expected.values())


def test_only_single_json_objects_are_decoded(spark):
    # The malformed payloads are synthetic test data.
    invalid_payloads = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        '{"a": 1',
        '{"a": 1,}',
        "{} {}",
        "{}]",
        "{},null",
    ]
    invalid_payloads += [
        "{},null]} junk",
        '{},null],"x":[1',
        '{"a": +INF}',
        '{"a": [-INF]}',
    ]
    assert decoded(spark, ["{}", *invalid_payloads]) == [(None,) * 7] + [None] * len(
        invalid_payloads
    )


@pytest.mark.parametrize("width", [7, 1])
def test_fuzzed_payloads_match_reference_decoder(spark, width):
    # The corruption is synthetic: random character edits are applied to a valid payload.
    rng = random.Random(5)
    valid_payload = (
        payload(trip(at(1, milliseconds=250)))[:-1] + ', "meter": {"fix": [1, "a"]}}'
    )
    payloads = []
    for _ in range(5000):
        text = valid_payload
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *'{}[]",:. -+e019x\\\n'])
            text = (
                text[:position]
                + replacement
                + text[position + rng.choice([0, 1, 1, 12]) :]
            )
        payloads.append(text)
    for text, values in zip(payloads, decoded(spark, payloads, TRIP_COLUMNS[:width])):
        expected = brute_force.decode(text)
        assert values == (expected and expected[:width]), text


def test_skipped_messages_are_counted(spark, awkward_dir, caplog):
    messages = brute_force.read_trip_messages(awkward_dir)
    skipped_count = sum(brute_force.decode(text) is None for _, _, text in messages)
    with caplog.at_level("INFO", "streakline"):
        assert (
            decode_trip_messages(spark, awkward_dir).count()
            == len(messages) - skipped_count
        )
    assert f"skipped {skipped_count} messages" in caplog.text


def test_encoding_keeps_null_fields_and_omits_zero_milliseconds(spark):
    trips_df = create_dataframe(
        spark, [trip(at(0, milliseconds=50), passengers=None)], TRIP_SCHEMA
    )
    assert json.loads(trips_df.select(encode_trip()).first()[0]) == dict(
        zip(
            TRIP_FIELDS,
            ["2022-08-10 12:00:00", "2022-08-10 12:00:00.050", 1, 2, None, 1.0, 1.0],
        )
    )


def test_encode_decode_round_trip(spark, data_dir):
    encoded_df = encode_trip_messages(spark, data_dir)
    expected_sql = f"WITH {ARCHIVE_CTES} SELECT {TRIP_COLUMNS_SQL} FROM archive"
    assert_matches_sql(encoded_df.drop("message"), expected_sql, data_dir)
    for *values, message in collect_sorted_rows(encoded_df):
        assert list(json.loads(message)) == list(TRIP_FIELDS)
        assert brute_force.decode(message) == tuple(values)
