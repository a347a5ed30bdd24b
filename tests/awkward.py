"""Generators for small edge-case tables. All values, including malformed ones, are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from tests.support import CSV_HEADER, NOON, at, csv_line, payload, trip

_ZONES = [1, 2, 3, 4, None, -1, 0]
_WAITS_MS = [
    0,
    1,
    1000,
    60_000,
    120_000,
    180_000,
    299_999,
    300_000,
    300_000,
    300_001,
    600_000,
]
_NUMBERS = [
    0.0,
    -0.0,
    1.25,
    2.5,
    7.75,
    -3.5,
    1e7,
    0.0001,
    None,
    math.nan,
    math.inf,
    -math.inf,
]

# Each burst starts just before a boundary: the Unix epoch, a DST gap or overlap, midnight,
# the start of a week, a load boundary or the model cutoff.
_BURST_START_TIMES = [
    datetime(1969, 12, 31, 23, 45),
    datetime(2022, 3, 13, 1, 50),
    datetime(2022, 8, 7, 23, 40),
    datetime(2022, 8, 10, 23, 50),
    datetime(2022, 8, 12, 23, 50),
    datetime(2022, 8, 19, 23, 55),
    datetime(2022, 8, 24, 23, 45),
    datetime(2022, 8, 26, 23, 55),
    datetime(2022, 11, 6, 0, 55),
]

_EDGE_CASE_PAYLOADS = [
    None,
    "",
    "   ",
    "\t",
    "null",
    "17",
    "meter offline",
    "{}",
    " {} ",
    "[]",
    f"[{payload(trip(at(0)))}]",
    payload(trip(at(0)))[:-9],
    payload(trip(at(0))) + " tail",
    "{}{}",
    "{},{}",
    '{"PULocationID": 7},null]} junk',
    '{"PULocationID": 7},null],"x":[1',
    '{"PULocationID": 7, "tip_amount": +INF}',
    '{"PULocationID": 7, "note": "a \\" +INF"}',
    "{'PULocationID': 1}",
    '{"PULocationID": 1, "PULocationID": 2, "tip_amount": 3, "tip_amount": null}',
    '{"pulocationid": 1, " tip_amount": 2, "meter": {"PULocationID": 3}, "größe": "ä"}',
    '{"PULocationID": " 7 ", "DOLocationID": true, "passenger_count": 2.5, "tip_amount": "NaN"}',
    '{"PULocationID": 2147483648, "DOLocationID": -2147483648, "passenger_count": 1e2}',
    '{"trip_distance": "1d", "tip_amount": "1e999", "passenger_count": [1], "PULocationID": ""}',
    '{"lpep_pickup_datetime": "2022-02-30 10:00:00", "lpep_dropoff_datetime": 1660132800}',
    '{"lpep_pickup_datetime": "2022-08-10T10:00:00", "lpep_dropoff_datetime": "2022-08-10"}',
    '{"lpep_pickup_datetime": " 2022-08-10 10:00:00.9999999999 ", "lpep_dropoff_datetime": NaN}',
]

_EDGE_CASE_LINES = [
    None,
    "",
    "   ",
    CSV_HEADER,
    ",,,,,,",
    ",,,,,,,",
    "2022-08-10 10:00:00",
    ' 2022-08-10 10:00:00 ,"2022-08-10 10:05:00.12345", 2.0 ,"3",1.5,.90,+1e1',
    '2022-13-01 10:00:00,2022-08-10 24:00:00,two,2147483648,NaN,"1,4",Infinity',
    '2022-08-10 10:00:00,2022-08-10 10:06:00,1,2,1,1.0,"never closed',
    '2022-08-10 10:00:00,2022-08-10 10:07:00,1,2,1,"1.0"x,2',
    '2022-08-10 10:00:00,2022-08-10 10:08:00,1,2,"""1""",0x10,1f',
    '"' + 'a "" long, remark ' * 2000 + '",2022-08-10 10:09:00,1,2',
]


def generate_edge_case_trips(
    rng: random.Random, pairs_per_burst: int = 8
) -> list[tuple]:
    """Generate bursts of trips spaced at and around the session gap threshold."""
    trips = [trip(None), trip(None, None, None, None, None, None, None)]
    for start in _BURST_START_TIMES:
        random_pairs = [
            tuple(rng.choices(_ZONES, k=2)) for _ in range(pairs_per_burst - 2)
        ]
        for pu, do in [(1, 2), (2, 1), *random_pairs]:
            event_time = start
            for _ in range(rng.randint(1, 16)):
                dropoff = event_time + timedelta(
                    microseconds=rng.choice([0, 0, 0, 1, 999])
                )
                pickup = rng.choice(
                    [None, event_time - timedelta(minutes=9), dropoff, event_time, NOON]
                )
                passengers = rng.choice([1, 2, 0, -1, None])
                row = trip(
                    dropoff, pu, do, passengers, *rng.choices(_NUMBERS, k=2), pickup
                )
                trips += [row] * rng.choice([1, 1, 1, 2])
                event_time += timedelta(milliseconds=rng.choice(_WAITS_MS))
    return trips


def _sort_by_arrival(rng: random.Random, trips: list[tuple]) -> list[tuple]:
    def sample_arrival_time(row: tuple) -> datetime:
        delay_seconds = rng.choice([0] * 12 + [3, 5, 6, 70, 290, 400, 900, 90_000])
        return (row[1] or NOON) + timedelta(seconds=delay_seconds)

    return sorted(trips, key=sample_arrival_time)


def _generate_messages(rng: random.Random, trips: list[tuple]) -> list[tuple]:
    final_trips = [
        trip(datetime(2022, 12, 1) + timedelta(minutes=m), None)
        for m in (0, 5, 10, 15, 15)
    ]
    payloads = [payload(row) for row in _sort_by_arrival(rng, trips) + final_trips]
    for extra_payload in _EDGE_CASE_PAYLOADS + rng.sample(payloads[:100], 20):
        payloads.insert(rng.randrange(100, len(payloads)), extra_payload)
    messages = []
    offset = -50
    ingested_at = datetime(2022, 3, 13, 1, 30)
    for text in payloads:
        offset += rng.choice([1, 1, 2, 1000, 2**40])
        ingested_at += timedelta(seconds=rng.choice([0, 1, 45, -2]))
        ingested_at += timedelta(microseconds=rng.choice([0, 7]))
        messages.append((offset, ingested_at, text))
    return messages


def _generate_csv_lines(rng: random.Random, trips: list[tuple]) -> list[tuple]:
    trips = _sort_by_arrival(rng, trips)
    reversed_header = ",".join(f'"{name}"' for name in reversed(CSV_HEADER.split(",")))
    files = {
        "plain.csv.gz": [CSV_HEADER, *map(csv_line, trips[::3]), *_EDGE_CASE_LINES],
        "Süd/depot 1+2%=.csv.gz": [
            reversed_header,
            *(csv_line(row[::-1]) for row in trips[1::3]),
        ],
        "007": [
            f"{CSV_HEADER},tip_amount,count",
            *(f"{csv_line(row)},9,-3" for row in trips[:4]),
        ],
        "lacking.csv.gz": [
            CSV_HEADER.lower(),
            "1,2,3,9223372036854775808",
            "1,2,3,4,5,6,7,8",
        ],
        "marked.csv.gz": [f"\ufeff{CSV_HEADER}", csv_line(trips[0])],
        "returns.csv.gz": [
            f"{line}\r" for line in (CSV_HEADER, csv_line(trips[1]), "", '1,"2"')
        ],
        "header only.csv.gz": [CSV_HEADER],
        "no header.csv.gz": [None, CSV_HEADER, csv_line(trips[0])],
    }
    rows = []
    for name, lines in files.items():
        line_no = rng.choice([0, 99_950])
        for text in lines:
            rows.append((name, line_no, text))
            line_no += rng.choice([1, 1, 1, 3, 700])
    return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    trips = generate_edge_case_trips(rng)
    hourly_trips = [trip(at(hours=hour), 4, 4) for hour in range(25)]
    outlier_trips = [trip(at(minutes), 4, 4) for minutes in (4, 8, 12)]
    late_trips = generate_edge_case_trips(rng, 3) + rng.sample(trips, 10)
    zones = [
        (1, "Mill", "North"),
        (2, "Mill", "north "),
        (3, None, "North"),
        (4, "Quay", None),
    ]
    payments = [
        ("V", "card", 10.0),
        ("V", "cash", math.nan),
        ("V", "dispute", 5.0),
        (None,) * 3,
    ]
    return {
        "trips": [
            row + rng.choice(payments) for row in trips + hourly_trips + outlier_trips
        ],
        "late_trips": [(date(2022, 9, rng.choice([1, 8])), *row) for row in late_trips],
        "trip_messages": _generate_messages(rng, trips),
        "trip_csv_lines": _generate_csv_lines(rng, trips),
        "zones": zones,
        "landing_events": [(2**31 - 1, at(microseconds=1))] * 3
        + [(None, at(days=1)), (-5, None)],
    }
