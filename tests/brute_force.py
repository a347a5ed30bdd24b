"""Row-by-row reference implementations in plain Python, used to verify the Spark jobs."""

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from streakline.schema import DEFAULT_DELAY, DEFAULT_GAP, TRIP_FIELDS
from tests.support import collect_sorted_rows


def _parse_timestamp(value) -> datetime | None:
    pattern = r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)(?:\.(\d+))?"
    match = isinstance(value, str) and re.fullmatch(pattern, value.strip(" "), re.ASCII)
    if not match:
        return None
    try:
        whole_seconds = datetime.strptime(match[1], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return whole_seconds + timedelta(milliseconds=int(f"{match[2] or ''}000"[:3]))


def _parse_double(value) -> float | None:
    text = str(value).strip(" ")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    return float(text) if math.isfinite(float(text)) else None


def _parse_int(value) -> int | None:
    number = _parse_double(value)
    is_int32 = number is not None and number.is_integer() and -(2**31) <= number < 2**31
    return int(number) if is_int32 else None


_PARSERS = {
    "timestamp_ntz": _parse_timestamp,
    "double": _parse_double,
    "int": _parse_int,
}


def decode(payload: str | None) -> tuple | None:
    """Parse a payload into the seven trip fields, or return None if it is not one JSON object."""
    try:
        record = json.loads(payload or "")
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    return tuple(
        _PARSERS[dtype](record.get(field)) for field, dtype in TRIP_FIELDS.items()
    )


def read_trip_messages(data_dir: str) -> list[tuple]:
    """Read the rows of ``trip_messages`` in offset order."""
    return collect_sorted_rows(pq.read_table(f"{data_dir}/trip_messages.parquet"))


def trips_in(messages: list[tuple]) -> list[tuple]:
    """Decode the messages and return the trips that have a drop-off time."""
    decoded = (decode(payload) for _, _, payload in messages)
    return [trip for trip in decoded if trip and trip[1]]


def summarize_streak(trips: list[tuple], gap: timedelta = DEFAULT_GAP) -> tuple:
    """Aggregate the trips of one streak into its ten output columns."""
    pickups, dropoffs, _, _, passengers, distances, tips = (
        [value for value in column if value is not None] for column in zip(*trips)
    )
    start, end = min(dropoffs), max(dropoffs) + gap
    totals = [
        sum(values) if values else None for values in (passengers, distances, tips)
    ]
    mean_tip = sum(tips) / len(tips) if tips else None
    minutes = (end - start) / timedelta(minutes=1)
    return (*trips[0][2:4], start, end, minutes, len(pickups), *totals, mean_tip)


def compute_streaks(trips: list[tuple], gap: timedelta = DEFAULT_GAP) -> list[tuple]:
    """Sessionize trips by zone pair and return one row per streak."""
    streaks_by_pair = defaultdict(list)
    for trip in sorted(trips, key=lambda trip: trip[1]):
        streaks = streaks_by_pair[trip[2:4]]
        if streaks and trip[1] - streaks[-1][-1][1] <= gap:
            streaks[-1].append(trip)
        else:
            streaks.append([trip])
    return [
        summarize_streak(streak, gap)
        for streaks in streaks_by_pair.values()
        for streak in streaks
    ]


def compute_streaks_with_late_trips(
    trips: list[tuple], gap: timedelta = DEFAULT_GAP, delay: timedelta = DEFAULT_DELAY
) -> tuple[list[tuple], int]:
    """Sessionize trips in arrival order and return the streaks and the dropped trip count.

    A late trip is dropped only if its window ends before the watermark and overlaps no open
    streak for its zone pair.
    """
    closed, active, dropped_count, watermark = [], [], 0, datetime.min
    for trip in trips:
        start, end = trip[1], trip[1] + gap
        closed += [streak for streak in active if streak[1] < watermark]
        active = [streak for streak in active if streak[1] >= watermark]
        overlapping = [
            streak
            for streak in active
            if streak[2][0][2:4] == trip[2:4]
            and streak[0] <= end
            and start <= streak[1]
        ]
        if overlapping or end >= watermark:
            starts, ends, members = zip((start, end, [trip]), *overlapping)
            active = [streak for streak in active if streak not in overlapping]
            active.append((min(starts), max(ends), sum(members, [])))
        else:
            dropped_count += 1
        watermark = max(watermark, start - delay)
    return [
        summarize_streak(members, gap) for _, _, members in closed + active
    ], dropped_count
