"""DuckDB SQL reference queries for the streak analyses, run against the same tables."""

from streakline.operators.sql import (
    ARCHIVE_CTES,
    PRECEDING_ROWS_FRAME,
    GAP,
    SUMMARY_COLUMNS_SQL,
    LONGEST_FIRST_ORDER,
    PAIR_KEYS,
    TRIP_COLUMNS_SQL,
    STREAK_COLUMNS_SQL,
    select_longest_per_pair,
    select_clean_trips,
    events,
    ms_between,
    select_numbered_events,
    select_ranked_pairs,
    pair_join_condition,
    streaks,
)

TRIPS_PROJECTION_SQL = f"""WITH {ARCHIVE_CTES}
SELECT {TRIP_COLUMNS_SQL}, epoch_ms(lpep_dropoff_datetime) AS dropoff_epoch_ms FROM archive"""

SESSION_STREAKS_SQL = f"WITH {ARCHIVE_CTES} SELECT {STREAK_COLUMNS_SQL} FROM streaks"

LONG_STREAK_SPANS_SQL = f"""WITH {ARCHIVE_CTES}
SELECT {SUMMARY_COLUMNS_SQL}, session_end - {GAP} AS last_dropoff,
    {ms_between("session_start", "last_dropoff")} / 60000 AS activity_span_minutes
FROM streaks WHERE session_duration_minutes > 5"""

STREAKS_WITHOUT_REPEATS_SQL = f"""WITH {ARCHIVE_CTES},
distinct_trips AS (SELECT {TRIP_COLUMNS_SQL}, {PAIR_KEYS}, t, count(*) AS copies FROM archive_events GROUP BY ALL)
{streaks("distinct_trips", "(sum(copies) - count(*))::BIGINT AS repeats_removed")}"""

PICKUP_ZONE_STREAKS_SQL = f"""WITH {ARCHIVE_CTES},
pickups AS ({events("archive", "lpep_pickup_datetime")})
SELECT pu_location, min(t) AS session_start, max(t) + {GAP} AS session_end,
    {ms_between("session_start", "session_end")} / 60000 AS session_duration_minutes,
    count(*) AS trip_count, count(DISTINCT do_location) AS destination_count,
    sum(passenger_count)::BIGINT AS total_passengers
FROM ({select_numbered_events("pickups", "pu_location")}) GROUP BY pu_location, streak_no"""

DISTRICT_STREAKS_SQL = f"""WITH {ARCHIVE_CTES},
located AS (
    SELECT e.*, p.district AS pu_district, d.district AS do_district
    FROM archive_events e
    LEFT JOIN zones p ON p.location_id = pu_location
    LEFT JOIN zones d ON d.location_id = do_location
)
SELECT pu_district, do_district, min(t) AS session_start, max(t) + {GAP} AS session_end,
    {ms_between("session_start", "session_end")} / 60000 AS session_duration_minutes,
    count(lpep_pickup_datetime) AS trip_count, count(DISTINCT [{PAIR_KEYS}]) AS zone_pair_count
FROM ({select_numbered_events("located", "pu_district, do_district")})
GROUP BY pu_district, do_district, streak_no"""

TRIP_STREAK_MEMBERSHIP_SQL = f"""WITH {ARCHIVE_CTES}
SELECT {PAIR_KEYS}, lpep_pickup_datetime AS pickup_time, t AS dropoff_time,
    min(t) OVER streak AS session_start, max(t) OVER streak + {GAP} AS session_end, streak_no,
    rank() OVER (streak ORDER BY t) AS position_in_streak,
    epoch_ms(t) - max(epoch_ms(t)) OVER (
        streak ORDER BY epoch_ms(t) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS ms_since_previous
FROM ({select_numbered_events("archive_events")})
WINDOW streak AS (PARTITION BY {PAIR_KEYS}, streak_no)"""

STREAK_CHANGE_FEED_SQL = f"""WITH {ARCHIVE_CTES},
both_tables AS (FROM archive UNION ALL BY NAME {select_clean_trips("late_trips")}),
all_events AS ({events("both_tables")}),
rebuilt AS ({streaks("all_events", "count(delivered_on) AS late_rows")})
SELECT coalesce(o.pu_location, n.pu_location) AS pu_location,
    coalesce(o.do_location, n.do_location) AS do_location,
    coalesce(o.session_start, n.session_start) AS session_start,
    CASE WHEN o.session_start IS NULL THEN 'insert' WHEN n.session_start IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    o.session_end AS old_end, n.session_end AS new_end,
    o.trip_count AS old_trip_count, n.trip_count AS new_trip_count
FROM streaks o FULL JOIN rebuilt n ON {pair_join_condition("o", "n")} AND o.session_start = n.session_start
WHERE n.late_rows IS DISTINCT FROM 0"""

LONGEST_STREAKS_SQL = f"""WITH {ARCHIVE_CTES}
SELECT {SUMMARY_COLUMNS_SQL}, total_passengers, total_distance, total_tips,
    row_number() OVER (ORDER BY {LONGEST_FIRST_ORDER}) AS streak_rank
FROM streaks"""

TOP_STREAKS_SQL = f"{LONGEST_STREAKS_SQL} QUALIFY streak_rank <= 10"

PAIR_LONGEST_STREAK_SQL = f"WITH {ARCHIVE_CTES} {select_ranked_pairs('streaks')}"

DAILY_TOP_STREAKS_SQL = f"""WITH {ARCHIVE_CTES},
best AS (
    SELECT *, session_start::DATE AS streak_date FROM streaks
    QUALIFY row_number() OVER (PARTITION BY streak_date, {PAIR_KEYS} ORDER BY {LONGEST_FIRST_ORDER}) = 1
)
SELECT streak_date,
    row_number() OVER (PARTITION BY streak_date ORDER BY {LONGEST_FIRST_ORDER})::INTEGER AS day_rank,
    {SUMMARY_COLUMNS_SQL}
FROM best QUALIFY day_rank <= 3"""

DISTRICT_STREAK_LEADERBOARD_SQL = f"""WITH {ARCHIVE_CTES}
SELECT p.district AS pu_district,
    row_number() OVER (PARTITION BY p.district ORDER BY {LONGEST_FIRST_ORDER})::INTEGER AS district_rank,
    p.zone_name AS pu_zone_name, d.zone_name AS do_zone_name, {SUMMARY_COLUMNS_SQL}
FROM ({select_longest_per_pair("streaks")})
LEFT JOIN zones p ON p.location_id = pu_location
LEFT JOIN zones d ON d.location_id = do_location
QUALIFY district_rank <= 5"""

WEEKLY_PAIR_RANK_MOVES_SQL = f"""WITH {ARCHIVE_CTES},
weekly AS (
    SELECT date_trunc('week', session_start)::DATE AS week_start, {PAIR_KEYS},
        max(session_duration_minutes) AS longest_minutes
    FROM streaks GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY longest_minutes DESC) AS week_rank
    FROM weekly
)
SELECT w.*, p.week_rank AS previous_rank, p.week_rank - w.week_rank AS places_gained
FROM ranked w LEFT JOIN ranked p ON {pair_join_condition("w", "p")} AND p.week_start = w.week_start - 7"""

PAIR_TRIP_TOTALS_SQL = f"""WITH {ARCHIVE_CTES}
SELECT pulocationid AS pu_location, dolocationid AS do_location, count(*) AS trip_rows,
    count(*) / (SELECT count(*) FROM trips) AS trip_share,
    sum(passenger_count)::BIGINT AS total_passengers, sum(trip_distance) AS total_distance,
    sum(tip_amount) AS total_tips, avg(tip_amount) AS avg_tip,
    count(DISTINCT lpep_dropoff_datetime::DATE) AS active_days
FROM archive GROUP BY pulocationid, dolocationid"""

PAIR_STREAK_SUMMARY_SQL = f"""WITH {ARCHIVE_CTES},
followed AS (
    SELECT *, lead(session_start) OVER (PARTITION BY {PAIR_KEYS} ORDER BY session_start) AS next_start
    FROM streaks
)
SELECT {PAIR_KEYS}, count(*) AS streak_count,
    count(*) FILTER (session_duration_minutes > 5) AS long_streak_count,
    sum(trip_count)::BIGINT AS total_trips, avg(session_duration_minutes) AS mean_minutes,
    median(session_duration_minutes) AS median_minutes,
    max(session_duration_minutes) AS longest_minutes,
    max({ms_between("session_end", "next_start")}) / 60000 AS longest_pause_minutes
FROM followed GROUP BY {PAIR_KEYS}"""

PAIR_GAP_PROFILE_SQL = f"""WITH {ARCHIVE_CTES},
waits AS (
    SELECT {PAIR_KEYS}, {ms_between(f"lag(t) OVER (PARTITION BY {PAIR_KEYS} ORDER BY t)", "t")} / 1000 AS wait
    FROM archive_events
)
SELECT {PAIR_KEYS}, count(*) AS wait_count, quantile_cont(wait, 0.5) AS median_seconds,
    quantile_cont(wait, 0.9) AS p90_seconds, max(wait) AS max_seconds,
    avg((wait <= 300)::INTEGER) AS share_within_gap
FROM waits WHERE wait IS NOT NULL GROUP BY {PAIR_KEYS}"""

PAIR_BUSIEST_WINDOW_SQL = f"""WITH {ARCHIVE_CTES},
windows AS (
    SELECT {PAIR_KEYS}, t AS window_start, count(*) OVER ahead AS trip_rows,
        (sum(passenger_count) OVER ahead)::BIGINT AS total_passengers
    FROM archive_events
    WINDOW ahead AS (PARTITION BY {PAIR_KEYS} ORDER BY t RANGE BETWEEN CURRENT ROW AND {GAP} FOLLOWING)
)
SELECT * FROM windows
QUALIFY row_number() OVER (PARTITION BY {PAIR_KEYS} ORDER BY trip_rows DESC, window_start) = 1"""

STREAK_RECORD_HISTORY_SQL = f"""WITH {ARCHIVE_CTES},
compared AS (
    SELECT {SUMMARY_COLUMNS_SQL}, max(session_duration_minutes) OVER (
        PARTITION BY {PAIR_KEYS} ORDER BY session_start {PRECEDING_ROWS_FRAME}
    ) AS previous_record_minutes
    FROM streaks
)
SELECT *, lead(session_start) OVER (PARTITION BY {PAIR_KEYS} ORDER BY session_start) AS beaten_at
FROM compared
WHERE previous_record_minutes IS NULL OR session_duration_minutes > previous_record_minutes"""

UNUSUAL_STREAKS_SQL = f"""WITH {ARCHIVE_CTES},
norms AS (
    SELECT {PAIR_KEYS}, avg(session_duration_minutes) AS pair_mean_minutes,
        stddev_samp(session_duration_minutes) AS pair_std_minutes
    FROM streaks GROUP BY ALL HAVING count(*) >= 20 AND count(DISTINCT session_duration_minutes) > 1
)
SELECT s.*, pair_mean_minutes, pair_std_minutes,
    (session_duration_minutes - pair_mean_minutes) / pair_std_minutes AS z_score
FROM (SELECT {SUMMARY_COLUMNS_SQL} FROM streaks) s JOIN norms n ON {pair_join_condition("s", "n")}
WHERE z_score > 3"""

STREAK_DURATION_HISTOGRAM_SQL = f"""WITH {ARCHIVE_CTES},
buckets AS (SELECT 5::BIGINT << range AS from_minutes FROM range(40))
SELECT from_minutes, 2 * from_minutes AS to_minutes, count(*) AS streak_count,
    count(*) / (SELECT count(*) FROM streaks) AS streak_share,
    sum(trip_count)::BIGINT AS total_trips, sum(s.total_tips) AS total_tips,
    sum(s.total_tips) / sum(tip_count) AS avg_tip
FROM streaks s JOIN buckets
    ON session_duration_minutes >= from_minutes AND session_duration_minutes < 2 * from_minutes
GROUP BY from_minutes"""

STREAKS_BY_HOUR_OF_WEEK_SQL = f"""WITH {ARCHIVE_CTES},
hours AS (
    SELECT (range // 24 + 1)::INTEGER AS day_of_week, (range % 24)::INTEGER AS hour_of_day
    FROM range(168)
)
SELECT day_of_week, hour_of_day, count(session_start) AS streak_count,
    count(*) FILTER (session_duration_minutes > 5) AS long_streak_count,
    count(DISTINCT [{PAIR_KEYS}]) FILTER (session_start IS NOT NULL) AS pair_count,
    avg(session_duration_minutes) AS mean_minutes, max(session_duration_minutes) AS longest_minutes
FROM hours
LEFT JOIN streaks ON isodow(session_start) = day_of_week AND hour(session_start) = hour_of_day
GROUP BY ALL"""

STREAK_GAP_SWEEP_SQL = f"""WITH {ARCHIVE_CTES},
gaps AS (SELECT unnest([1, 2, 5, 10, 15, 30, 60]) AS gap_minutes),
tried AS (
    SELECT *, unnest((SELECT list(gap_minutes) FROM gaps)) AS gap_minutes FROM archive_events
),
swept AS (
    {streaks("tried", "count(*) AS trip_rows", f"gap_minutes, {PAIR_KEYS}", "to_minutes(gap_minutes)")}
)
SELECT gap_minutes, count(session_start) OVER same_gap AS streak_count,
    count(*) FILTER (trip_rows = 1) OVER same_gap AS lone_streak_count,
    avg(session_duration_minutes) OVER same_gap AS mean_minutes,
    session_duration_minutes AS longest_minutes, {PAIR_KEYS}, session_start
FROM gaps LEFT JOIN swept USING (gap_minutes)
WINDOW same_gap AS (PARTITION BY gap_minutes)
QUALIFY row_number() OVER (same_gap ORDER BY {LONGEST_FIRST_ORDER}) = 1"""

FEED_SILENCES_SQL = f"""WITH {ARCHIVE_CTES}
SELECT lag(t) OVER (ORDER BY t) AS silence_start, t AS silence_end,
    {ms_between("silence_start", "t")} / 60000 AS silence_minutes
FROM archive_events QUALIFY silence_minutes > 5"""

PEAK_OPEN_STREAKS_SQL = f"""WITH {ARCHIVE_CTES},
steps AS (
    SELECT session_start AS t, 1 AS step FROM streaks UNION ALL SELECT session_end, -1 FROM streaks
),
levels AS (SELECT *, (sum(step) OVER (ORDER BY t))::BIGINT AS open_streaks FROM steps)
SELECT date_trunc('hour', t) AS hour_start, count(*) AS streaks_started,
    max(open_streaks) AS peak_open, first(t ORDER BY open_streaks DESC, t) AS peak_at
FROM levels WHERE step = 1 GROUP BY ALL"""

DAILY_STREAK_COVERAGE_SQL = f"""WITH {ARCHIVE_CTES},
days AS (
    SELECT *, unnest(range(session_start::DATE::TIMESTAMP, session_end, INTERVAL 1 DAY)) AS midnight
    FROM streaks
),
parts AS (
    SELECT {PAIR_KEYS}, midnight, greatest(session_start, midnight) AS part_start,
        least(session_end, midnight + INTERVAL 1 DAY) AS part_end
    FROM days
)
SELECT {PAIR_KEYS}, midnight::DATE AS service_date, count(*) AS streak_count,
    sum({ms_between("part_start", "part_end")}) / 60000 AS covered_minutes
FROM parts GROUP BY ALL"""

OPPOSITE_STREAK_OVERLAPS_SQL = f"""WITH {ARCHIVE_CTES},
lasting AS (SELECT * FROM streaks WHERE session_duration_minutes > 5)
SELECT o.pu_location AS zone_a, o.do_location AS zone_b,
    o.session_start AS outbound_start, r.session_start AS return_start,
    greatest(o.session_start, r.session_start) AS overlap_start,
    least(o.session_end, r.session_end) AS overlap_end,
    {ms_between("overlap_start", "overlap_end")} / 60000 AS overlap_minutes
FROM lasting o JOIN lasting r ON o.pu_location = r.do_location AND o.do_location = r.pu_location
WHERE zone_a < zone_b AND overlap_end > overlap_start"""

STREAK_CLUSTERS_SQL = f"""WITH RECURSIVE {ARCHIVE_CTES},
kept AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY session_start, {PAIR_KEYS}) AS id FROM streaks
    WHERE session_duration_minutes > 10 AND pu_location IS NOT NULL AND do_location IS NOT NULL
),
visits AS (SELECT *, unnest([{PAIR_KEYS}]) AS zone FROM kept),
links AS MATERIALIZED (
    SELECT DISTINCT a.id AS one, b.id AS other FROM visits a JOIN visits b USING (zone)
    WHERE a.session_start < b.session_end AND b.session_start < a.session_end
),
reached(origin, id) AS (
    SELECT one, one FROM links GROUP BY one HAVING min(other) = one
    UNION
    SELECT origin, other FROM reached JOIN links ON one = id WHERE other > origin
),
origins AS (SELECT id, min(origin) AS origin FROM reached GROUP BY id)
SELECT s.pu_location, s.do_location, s.session_start, s.session_end,
    f.session_start AS cluster_start, f.pu_location AS cluster_pu, f.do_location AS cluster_do,
    max(s.session_end) OVER (PARTITION BY origin) AS cluster_end,
    count(*) OVER (PARTITION BY origin) AS cluster_size
FROM kept s JOIN origins o ON o.id = s.id JOIN kept f ON f.id = origin"""
