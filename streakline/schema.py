"""Column names, types and defaults shared by every job."""

from collections.abc import Mapping
from datetime import timedelta

# The session gap (longest wait within a streak) and the watermark delay for streamed trips.
DEFAULT_GAP = timedelta(minutes=5)
DEFAULT_DELAY = timedelta(seconds=5)

# The seven trip fields as named in CSV headers and JSON messages. Tables use lowercase names.
TRIP_FIELDS = {
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "PULocationID": "int",
    "DOLocationID": "int",
    "passenger_count": "int",
    "trip_distance": "double",
    "tip_amount": "double",
}
TRIP_COLUMNS = tuple(field.lower() for field in TRIP_FIELDS)
NUMERIC_FIELDS = tuple(
    field for field, dtype in TRIP_FIELDS.items() if dtype != "timestamp_ntz"
)
PICKUP, DROPOFF = TRIP_COLUMNS[:2]
# The columns that determine which streak a trip belongs to.
EVENT_COLUMNS = (DROPOFF, "pulocationid", "dolocationid")

# A zone pair: the pickup zone and the drop-off zone, in that order.
PAIR_KEYS = ("pu_location", "do_location")

# The ten columns of a published streak.
STREAK_FIELDS = {
    "pu_location": "int",
    "do_location": "int",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "session_duration_minutes": "double",
    "trip_count": "bigint",
    "total_passengers": "int",
    "total_distance": "double",
    "total_tips": "double",
    "avg_tip": "double",
}
STREAK_COLUMNS = tuple(STREAK_FIELDS)
DURATION = "session_duration_minutes"
STREAK_BOUNDS = ("session_start", "session_end", DURATION)
STREAK_SUMMARY_COLUMNS = (*PAIR_KEYS, *STREAK_BOUNDS, "trip_count")


def to_ddl(fields: Mapping[str, str]) -> str:
    """Return a DDL schema string for ``fields``, with lowercase column names."""
    return ", ".join(f"{name.lower()} {dtype}" for name, dtype in fields.items())


TRIP_SCHEMA = to_ddl(TRIP_FIELDS)
STREAK_SCHEMA = to_ddl(STREAK_FIELDS)
MESSAGE_SCHEMA = "msg_offset bigint, appended_at timestamp_ntz, payload string"
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
LANDING_SCHEMA = "test_data int, event_timestamp timestamp_ntz"
