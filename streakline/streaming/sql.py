"""DuckDB reference queries for each streaming job's output once all input is processed."""

from streakline.operators.sql import (
    ARCHIVE_CTES,
    DELAY,
    SUMMARY_COLUMNS_SQL,
    PAIR_KEYS,
    TRIP_COLUMNS_SQL,
    STREAK_COLUMNS_SQL,
    TOPIC,
    select_longest_per_pair,
    select_numbered_events,
    streaks,
)

STREAMED_CTES = f"""{TOPIC},
streamed AS (
    SELECT *, (SELECT max(t) FROM arrivals) - {DELAY} AS watermark_time FROM ({streaks("on_time")})
),
emitted AS (SELECT {STREAK_COLUMNS_SQL} FROM streamed WHERE session_end < watermark_time)"""

STREAM_SESSION_STREAKS_SQL = f"WITH {STREAMED_CTES} SELECT * FROM emitted"

STREAM_OPEN_STREAKS_SQL = f"""WITH {STREAMED_CTES}
SELECT * FROM streamed WHERE session_end >= watermark_time"""

STREAM_PAIR_LEADERBOARD_SQL = f"""WITH {STREAMED_CTES},
counted AS (SELECT {SUMMARY_COLUMNS_SQL}, count(*) OVER (PARTITION BY {PAIR_KEYS}) AS streak_count FROM emitted)
{select_longest_per_pair("counted")}"""

STREAM_REPLAY_STREAKS_SQL = f"WITH {TOPIC} {streaks('arrivals')}"

STREAM_STREAK_ALERTS_SQL = f"""WITH {TOPIC},
running AS (
    SELECT {PAIR_KEYS}, min(t) OVER so_far AS session_start, t AS alert_time,
        count(*) OVER so_far AS trips_so_far
    FROM ({select_numbered_events("on_time")})
    WINDOW so_far AS (PARTITION BY {PAIR_KEYS}, streak_no ORDER BY t)
)
SELECT * FROM running WHERE alert_time >= session_start + INTERVAL 15 MINUTE
QUALIFY row_number() OVER (PARTITION BY {PAIR_KEYS}, session_start ORDER BY alert_time) = 1"""

STREAM_INGEST_TRIPS_SQL = f"""WITH {TOPIC}
SELECT m.msg_offset, CASE
        WHEN coalesce(trim(payload, ' '), '') = '' THEN 'blank'
        WHEN d.msg_offset IS NULL THEN 'malformed'
        WHEN t IS NULL THEN 'no_dropoff' ELSE 'stored' END AS outcome,
    t AS dropoff_time, {PAIR_KEYS}, CASE WHEN t IS NULL THEN payload END AS raw_payload
FROM trip_messages m
LEFT JOIN decoded d ON d.msg_offset = m.msg_offset
LEFT JOIN arrivals a ON a.msg_offset = m.msg_offset"""

STREAM_DROP_RESENT_TRIPS_SQL = f"""WITH {TOPIC}
SELECT min(msg_offset) AS msg_offset, {TRIP_COLUMNS_SQL} FROM arrivals GROUP BY {TRIP_COLUMNS_SQL}"""

STREAM_INGEST_METRICS_SQL = f"""WITH {TOPIC}
SELECT date_trunc('hour', m.appended_at) AS hour_start, count(*) AS message_count,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    count(*) / 3600 AS messages_per_second,
    count(*) - count(d.msg_offset) AS malformed_count,
    count(d.msg_offset) - count(t) AS no_dropoff_count,
    count(*) FILTER (is_late) AS late_count, count(*) FILTER (NOT is_late) AS accepted_count
FROM trip_messages m
LEFT JOIN decoded d ON d.msg_offset = m.msg_offset
LEFT JOIN arrivals a ON a.msg_offset = m.msg_offset
GROUP BY ALL"""

STREAM_TUMBLING_PAIR_TOTALS_SQL = f"""WITH {ARCHIVE_CTES}
SELECT {PAIR_KEYS}, date_trunc('hour', t) AS window_start,
    date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
    count(lpep_pickup_datetime) AS trip_count, sum(passenger_count)::BIGINT AS total_passengers,
    sum(trip_distance) AS total_distance, sum(tip_amount) AS total_tips, avg(tip_amount) AS avg_tip
FROM archive_events GROUP BY ALL"""

STREAM_SLIDING_DISTRICT_ARRIVALS_SQL = f"""WITH {TOPIC},
windowed AS (
    SELECT district AS do_district, passenger_count,
        date_trunc('minute', t) - to_minutes(minute(t) % 5 + unnest([0, 5, 10])) AS window_start
    FROM arrivals LEFT JOIN zones ON location_id = do_location
)
SELECT do_district, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) AS arrival_count, sum(passenger_count)::BIGINT AS total_passengers
FROM windowed GROUP BY ALL"""

STREAM_SOURCE_SQL_SQL = f"""WITH {TOPIC}
SELECT pulocationid AS pu_location, count(*) AS message_count,
    count(lpep_pickup_datetime) AS trip_count, sum(passenger_count)::BIGINT AS total_passengers,
    sum(trip_distance) AS total_distance, sum(tip_amount) AS total_tips,
    max(lpep_dropoff_datetime) AS last_dropoff
FROM decoded GROUP BY ALL"""
