"""Reference implementations of the operators as DuckDB SQL fragments and CTEs.

Each package's ``sql`` module uses these fragments to define the expected results of its queries.
The SQL is written for clarity, with global windows and self-joins, and shares no logic with the
Spark code. Tests compare the two; no job runs this SQL.
"""

GAP = "INTERVAL 5 MINUTE"
DELAY = "INTERVAL 5 SECOND"
PAIR_KEYS = "pu_location, do_location"
TRIP_COLUMNS_SQL = (
    "lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid, passenger_count,"
    " trip_distance, tip_amount"
)
TRIP_FIELD_NAMES_SQL = (
    "['lpep_pickup_datetime', 'lpep_dropoff_datetime', 'PULocationID', 'DOLocationID',"
    " 'passenger_count', 'trip_distance', 'tip_amount']"
)
SUMMARY_COLUMNS_SQL = (
    f"{PAIR_KEYS}, session_start, session_end, session_duration_minutes, trip_count"
)
STREAK_COLUMNS_SQL = (
    f"{SUMMARY_COLUMNS_SQL}, total_passengers, total_distance, total_tips, avg_tip"
)
LONGEST_FIRST_ORDER = "session_duration_minutes DESC, session_start, pu_location NULLS FIRST, do_location NULLS FIRST"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
STATISTICS = """avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value"""


def cut(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to millisecond precision."""
    return f"({timestamp} - to_microseconds(microsecond({timestamp}) % 1000))"


def ms_between(start: str, end: str) -> str:
    """Return SQL for the milliseconds elapsed from ``start`` to ``end``."""
    return f"(epoch_ms({end}) - epoch_ms({start}))"


def pair_join_condition(left: str, right: str) -> str:
    """Return a null-safe join condition on the zone pair of two tables."""
    return (
        f"{left}.pu_location IS NOT DISTINCT FROM {right}.pu_location"
        f" AND {left}.do_location IS NOT DISTINCT FROM {right}.do_location"
    )


def select_clean_trips(table: str) -> str:
    """Select typed trips, truncating timestamps to milliseconds and nulling non-finite numbers."""
    return f"""SELECT * REPLACE (
        {cut("lpep_pickup_datetime")} AS lpep_pickup_datetime,
        {cut("lpep_dropoff_datetime")} AS lpep_dropoff_datetime,
        CASE WHEN isfinite(trip_distance) THEN trip_distance END AS trip_distance,
        CASE WHEN isfinite(tip_amount) THEN tip_amount END AS tip_amount
    ) FROM {table}"""


def events(table: str, time_col: str = "lpep_dropoff_datetime") -> str:
    """Select trips with a non-null event time ``t``, aliasing their zones as the pair keys."""
    return f"""SELECT *, pulocationid AS pu_location, dolocationid AS do_location, {time_col} AS t
    FROM {table} WHERE {time_col} IS NOT NULL"""


def select_numbered_events(table: str, keys: str = PAIR_KEYS, gap: str = GAP) -> str:
    """Select events with their per-key ``streak_no``."""
    return f"""SELECT *, sum(opens) OVER (PARTITION BY {keys} ORDER BY t)::BIGINT AS streak_no
    FROM (
        SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY {keys} ORDER BY t) + {gap}
                  THEN 0 ELSE 1 END AS opens
        FROM {table}
    )"""


def streaks(
    table: str, extra_aggs: str = "", keys: str = PAIR_KEYS, gap: str = GAP
) -> str:
    """Return SQL that aggregates events into streaks, including any ``extra_aggs``."""
    return f"""SELECT {keys}, min(t) AS session_start, max(t) + {gap} AS session_end,
        {ms_between("min(t)", f"max(t) + {gap}")} / 60000 AS session_duration_minutes,
        count(lpep_pickup_datetime) AS trip_count,
        try_cast(sum(passenger_count) AS INTEGER) AS total_passengers,
        sum(trip_distance) AS total_distance, sum(tip_amount) AS total_tips,
        avg(tip_amount) AS avg_tip, {extra_aggs}
    FROM ({select_numbered_events(table, keys, gap)})
    GROUP BY {keys}, streak_no"""


def select_longest_per_pair(table: str) -> str:
    """Select each zone pair's longest streak."""
    return f"""SELECT * FROM {table}
    QUALIFY row_number() OVER (PARTITION BY {PAIR_KEYS} ORDER BY {LONGEST_FIRST_ORDER}) = 1"""


def select_ranked_pairs(table: str) -> str:
    """Select each zone pair's longest streak with its ``pair_rank``."""
    return f"""SELECT {SUMMARY_COLUMNS_SQL}, row_number() OVER (ORDER BY {LONGEST_FIRST_ORDER}) AS pair_rank
    FROM ({select_longest_per_pair(table)})"""


def _parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'
        THEN try_cast(left({expr}, 23) AS TIMESTAMP) END"""


def _parse_double(expr: str) -> str:
    return f"""CASE WHEN {is_decimal(expr)} AND isfinite(try_cast({expr} AS DOUBLE))
        THEN try_cast({expr} AS DOUBLE) END"""


def _parse_int(expr: str) -> str:
    return f"CASE WHEN {_parse_double(expr)} % 1 = 0 THEN try_cast({_parse_double(expr)} AS INTEGER) END"


def is_decimal(expr: str) -> str:
    """Return a SQL predicate that checks whether a string is a valid decimal number."""
    return rf"regexp_full_match({expr}, '[+-]?(\d+|\d+\.\d*|\.\d+)([eE][+-]?\d+)?')"


# The seven trip columns, parsed from ``texts``, a list of their trimmed raw strings.
_TYPED_COLUMNS_SQL = f"""{_parse_timestamp("texts[1]")} AS lpep_pickup_datetime,
    {_parse_timestamp("texts[2]")} AS lpep_dropoff_datetime,
    {_parse_int("texts[3]")} AS pulocationid,
    {_parse_int("texts[4]")} AS dolocationid,
    {_parse_int("texts[5]")} AS passenger_count,
    {_parse_double("texts[6]")} AS trip_distance,
    {_parse_double("texts[7]")} AS tip_amount"""

# CTEs that clean the trip archive, keep trips with a drop-off time, and build their streaks.
ARCHIVE_CTES = f"""archive AS ({select_clean_trips("trips")}),
archive_events AS ({events("archive")}),
streaks AS ({streaks("archive_events", "count(tip_amount) AS tip_count")})"""

# CTEs that select the topic's JSON objects, decode them into trips, and flag late arrivals.
TOPIC = f"""objects AS MATERIALIZED (
    SELECT * FROM trip_messages
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
),
members AS (
    SELECT msg_offset, appended_at, list_reverse(json_keys(payload)) AS json_keys,
        list_reverse(json_extract_string(payload, '$.*')) AS json_values
    FROM objects
),
decoded AS (
    SELECT *, {_TYPED_COLUMNS_SQL} FROM (
        SELECT *, [trim(json_values[list_position(json_keys, name)], ' ') FOR name IN {TRIP_FIELD_NAMES_SQL}]
            AS texts
        FROM members
    )
),
arrivals AS (
    SELECT *, max(t) OVER (ORDER BY msg_offset {PRECEDING_ROWS_FRAME}) AS latest,
        coalesce(t < latest - {DELAY}, false) AS is_late
    FROM ({events("decoded")})
),
on_time AS (SELECT * FROM arrivals WHERE NOT is_late)"""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

# CTEs that split the CSV files into headers and records, and parse the valid records into trips.
CSV_FILE_CTES = f"""split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        coalesce(trim(line_text, ' '), '') = '' AS is_blank,
        CASE WHEN NOT is_blank AND regexp_full_match(',' || line_text, '(,{_CSV_FIELD_PATTERN})+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line_text, ',{_CSV_FIELD_PATTERN}', 1)
        ] END AS fields
    FROM (
        SELECT file_name, line_no,
            regexp_replace(ltrim(line_text, chr(65279)), chr(13) || '$', '') AS line_text
        FROM trip_csv_lines
    )
),
headers AS (
    SELECT file_name, names,
        [name FOR name IN {TRIP_FIELD_NAMES_SQL} IF NOT list_contains(names, name)] AS missing
    FROM (SELECT file_name, coalesce(fields, []) AS names FROM split_lines WHERE is_header)
),
records AS (
    SELECT *, fields IS NULL OR len(fields) > len(names) AS is_rejected
    FROM split_lines JOIN headers USING (file_name)
    WHERE NOT is_header AND NOT is_blank
),
file_trips AS (
    SELECT file_name, line_no, {_TYPED_COLUMNS_SQL} FROM (
        SELECT *, [trim(fields[list_position(names, name)], ' ') FOR name IN {TRIP_FIELD_NAMES_SQL}] AS texts
        FROM records WHERE NOT is_rejected AND len(missing) = 0
    )
)"""
