"""DuckDB reference queries that define the expected audit results over the same tables."""

from streakline.operators.sql import (
    ARCHIVE_CTES,
    DELAY,
    CSV_FILE_CTES,
    PAIR_KEYS,
    TRIP_COLUMNS_SQL,
    TRIP_FIELD_NAMES_SQL,
    STATISTICS,
    TOPIC,
    cut,
    is_decimal,
    ms_between,
    pair_join_condition,
    streaks,
)

DAILY_TRIP_PROFILE_SQL = f"""WITH {ARCHIVE_CTES},
cells AS (
    SELECT lpep_dropoff_datetime::DATE AS dropoff_date,
        unnest(['passenger_count', 'trip_distance', 'tip_amount']) AS column_name,
        unnest([passenger_count, trip_distance, tip_amount]) AS value
    FROM archive
)
SELECT dropoff_date, column_name, count(value) AS value_count,
    count(*) - count(value) AS null_count, {STATISTICS}
FROM cells GROUP BY ALL"""

TRIP_FILE_SHAPES_SQL = f"""WITH {CSV_FILE_CTES}
SELECT h.file_name, count(line_no) AS row_count, len(h.names)::INTEGER AS column_count,
    coalesce(array_to_string(h.names, ','), '') AS column_names,
    coalesce(array_to_string(h.missing, ','), '') AS missing_columns,
    count(*) FILTER (len(fields) < len(h.names)) AS short_lines,
    count(*) FILTER (is_rejected) AS rejected_lines
FROM headers h LEFT JOIN records USING (file_name)
GROUP BY h.file_name, h.names, h.missing"""

TRIP_FILE_COLUMN_TYPES_SQL = f"""WITH {CSV_FILE_CTES},
header_fields AS (
    SELECT file_name, generate_subscripts(names, 1)::INTEGER AS column_position,
        unnest(names) AS column_name
    FROM headers
),
cells AS (
    SELECT file_name, column_position, column_name, line_no,
        nullif(nullif(trim(fields[column_position], ' '), ''), 'NaN') AS cell
    FROM header_fields LEFT JOIN (FROM records WHERE NOT is_rejected) USING (file_name)
)
SELECT file_name, column_position, column_name,
    CASE
        WHEN bool_and(try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS BIGINT) IS NOT NULL)
            THEN 'bigint'
        WHEN bool_and(cell IS NULL OR {is_decimal("cell")}) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count, count(line_no) - count(cell) AS missing_count
FROM cells GROUP BY file_name, column_position, column_name"""

TRIP_FILE_PROBLEMS_SQL = f"""WITH {CSV_FILE_CTES}
SELECT file_name, line_no,
    CASE WHEN fields IS NULL THEN 'broken quoting' ELSE 'more fields than the header' END
        AS problem,
    line_text
FROM records WHERE is_rejected AND len(missing) = 0
UNION ALL
SELECT file_name, NULL, 'lacks ' || array_to_string(missing, ', '), NULL
FROM headers WHERE len(missing) > 0"""

DECODE_TRIP_MESSAGES_SQL = (
    f"WITH {TOPIC} SELECT msg_offset, {TRIP_COLUMNS_SQL} FROM decoded"
)

MESSAGE_FIELD_HEALTH_SQL = f"""WITH {TOPIC},
cells AS (
    SELECT json_keys, unnest({TRIP_FIELD_NAMES_SQL}) AS field_name, unnest(texts) AS cell,
        unnest([{TRIP_COLUMNS_SQL.replace(",", " IS NOT NULL,")} IS NOT NULL]) AS is_read
    FROM decoded
),
judged AS (
    SELECT field_name, CASE
        WHEN NOT list_contains(json_keys, field_name) THEN 'absent'
        WHEN cell IS NULL OR cell IN ('', 'NaN') THEN 'empty'
        WHEN is_read THEN 'readable' ELSE 'unreadable' END AS health
    FROM cells
)
SELECT field_name, count(*) FILTER (health = 'absent') AS absent_count,
    count(*) FILTER (health = 'empty') AS empty_count,
    count(*) FILTER (health = 'unreadable') AS unreadable_count,
    count(*) FILTER (health = 'readable') AS readable_count
FROM (SELECT unnest({TRIP_FIELD_NAMES_SQL}) AS field_name) LEFT JOIN judged USING (field_name)
GROUP BY ALL"""

MESSAGE_KEY_DRIFT_SQL = f"""WITH {TOPIC}
SELECT json_key, count(DISTINCT msg_offset) AS message_count, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, min(appended_at) AS first_seen,
    list_contains({TRIP_FIELD_NAMES_SQL}, json_key) AS is_expected
FROM (SELECT *, unnest(json_keys) AS json_key FROM members) GROUP BY json_key"""

PUBLISH_PROGRESS_SQL = """
SELECT row_number() OVER (ORDER BY msg_offset) AS records_sent, msg_offset,
    100 * records_sent / count(*) OVER () AS percent_done,
    strftime(appended_at, '%Y-%m-%dT%H:%M:%S.%f') AS appended_iso,
    (epoch_us(appended_at) - epoch_us(first(appended_at) OVER (ORDER BY msg_offset))) / 1e6
        AS elapsed_seconds,
    CASE WHEN elapsed_seconds > 0 THEN records_sent / elapsed_seconds END AS records_per_second
FROM trip_messages
QUALIFY records_sent % 10000 = 0 OR records_sent = count(*) OVER ()"""

PUBLISH_RECONCILIATION_SQL = f"""WITH {CSV_FILE_CTES}, {TOPIC},
filed AS (SELECT {TRIP_COLUMNS_SQL} FROM file_trips),
sent AS (SELECT {TRIP_COLUMNS_SQL} FROM decoded),
sides AS (
    SELECT *, 'file' AS side FROM filed
    UNION ALL SELECT *, 'topic' FROM sent
    UNION ALL SELECT *, 'both' FROM (FROM filed INTERSECT ALL FROM sent)
),
counts AS (
    SELECT lpep_dropoff_datetime::DATE AS dropoff_date,
        count(*) FILTER (side = 'file') AS file_trips,
        count(*) FILTER (side = 'topic') AS topic_trips,
        count(*) FILTER (side = 'both') AS matched_trips
    FROM sides GROUP BY ALL
)
SELECT *, file_trips - matched_trips AS missing_trips, topic_trips - matched_trips AS surplus_trips
FROM counts"""

LATE_MESSAGES_SQL = f"""WITH {TOPIC}
SELECT msg_offset, {PAIR_KEYS}, t AS dropoff_time, latest - {DELAY} AS watermark_time,
    {ms_between("t", "watermark_time")} AS late_by_ms
FROM arrivals WHERE is_late"""

WATERMARK_DELAY_SWEEP_SQL = f"""WITH {TOPIC},
delays AS (
    SELECT unnest([0, 5, 30, 60, 300, 1800, 3600, 86400]) AS delay_seconds,
        (SELECT count(*) FROM arrivals) AS total_trips
)
SELECT delay_seconds, total_trips, count(t) AS late_trips,
    count(t) / nullif(total_trips, 0) AS late_share,
    count(DISTINCT [{PAIR_KEYS}]) FILTER (t IS NOT NULL) AS pairs_affected
FROM delays LEFT JOIN arrivals ON {ms_between("t", "latest")} > 1000 * delay_seconds
GROUP BY delay_seconds, total_trips"""

WATERMARK_JUMPS_SQL = f"""WITH {TOPIC},
holders AS (
    SELECT * FROM arrivals QUALIFY row_number() OVER (PARTITION BY t ORDER BY msg_offset) = 1
),
blame AS (SELECT latest AS t, count(*) AS trips_made_late FROM arrivals WHERE is_late GROUP BY 1)
SELECT msg_offset, {PAIR_KEYS}, t AS dropoff_time, {ms_between(cut("appended_at"), "t")} AS lead_ms,
    trips_made_late
FROM holders JOIN blame USING (t)"""

LATE_DATA_IMPACT_SQL = f"""WITH {TOPIC},
complete AS (
    SELECT {PAIR_KEYS}, sum(late)::BIGINT AS late_trips, count(*) AS streaks,
        max(session_duration_minutes) AS longest
    FROM ({streaks("arrivals", "count(*) FILTER (is_late) AS late")}) GROUP BY ALL
),
punctual AS (
    SELECT {PAIR_KEYS}, count(*) AS streaks, max(session_duration_minutes) AS longest
    FROM ({streaks("on_time")}) GROUP BY ALL
)
SELECT c.pu_location, c.do_location, late_trips, c.streaks AS streaks_all,
    coalesce(p.streaks, 0) AS streaks_on_time, c.longest AS longest_all_minutes,
    p.longest AS longest_on_time_minutes
FROM complete c LEFT JOIN punctual p ON {pair_join_condition("c", "p")} WHERE late_trips > 0"""

DAILY_DELIVERY_LAG_SQL = f"""WITH {TOPIC},
lags AS (SELECT *, {ms_between("t", cut("appended_at"))} / 1000 AS seconds FROM arrivals)
SELECT appended_at::DATE AS arrival_date, count(*) AS trip_rows,
    count(*) FILTER (seconds < 0) AS early_trips, quantile_cont(seconds, 0.5) AS median_seconds,
    quantile_cont(seconds, 0.9) AS p90_seconds, quantile_cont(seconds, 0.99) AS p99_seconds,
    max(seconds) AS max_seconds
FROM lags GROUP BY ALL"""
