"""DuckDB reference queries that compute the batch jobs' expected results from the same tables."""

from streakline.operators.sql import (
    ARCHIVE_CTES,
    PAIR_KEYS,
    TRIP_COLUMNS_SQL,
    select_clean_trips,
    events,
    select_numbered_events,
    streaks,
)

LANDING_ZONE_SETUP_SQL = """
SELECT event_timestamp::DATE AS event_date, count(*) AS row_count, count(test_data) AS value_count,
    sum(test_data)::BIGINT AS value_sum, min(event_timestamp) AS first_event,
    max(event_timestamp) AS last_event
FROM landing_events GROUP BY ALL"""

BACKFILL_TRIP_TOPIC_SQL = f"WITH {ARCHIVE_CTES} SELECT {TRIP_COLUMNS_SQL} FROM archive"

VALIDATE_TRIPS_SQL = f"""WITH {ARCHIVE_CTES},
judged AS (
    SELECT lpep_dropoff_datetime::DATE AS dropoff_date, CASE
        WHEN lpep_dropoff_datetime IS NULL THEN 'no_dropoff'
        WHEN lpep_pickup_datetime IS NULL THEN 'no_pickup'
        WHEN NOT EXISTS (FROM zones WHERE location_id = pulocationid)
            OR NOT EXISTS (FROM zones WHERE location_id = dolocationid) THEN 'unknown_zone'
        WHEN lpep_dropoff_datetime < lpep_pickup_datetime THEN 'ends_before_start'
        WHEN least(passenger_count, trip_distance, tip_amount) < 0 THEN 'negative_value'
        ELSE 'valid' END AS verdict
    FROM archive
)
SELECT dropoff_date, verdict, count(*) AS trip_rows FROM judged GROUP BY ALL"""

INCREMENTAL_STREAKS_SQL = f"""WITH {ARCHIVE_CTES},
in_runs AS (
    SELECT *, CASE WHEN t < '2022-08-13' THEN 1 WHEN t < '2022-08-20' THEN 2
        WHEN t < '2022-08-27' THEN 3 ELSE 4 END AS run
    FROM archive_events
)
{streaks("in_runs", "min(run) AS first_run, max(run) AS last_run")}"""

MERGE_LATE_TRIPS_SQL = f"""WITH {ARCHIVE_CTES},
both_tables AS (FROM archive UNION ALL BY NAME {select_clean_trips("late_trips")}),
all_events AS ({events("both_tables")})
{streaks("all_events", "max(delivered_on) AS last_delivery")}"""

RETRACT_TRIPS_FROM_STREAKS_SQL = f"""WITH {ARCHIVE_CTES},
remaining AS (
    SELECT * EXCLUDE (opens, streak_no),
        CASE WHEN bool_or(payment_type = 'dispute') OVER original THEN min(t) OVER original END
            AS origin
    FROM ({select_numbered_events("archive_events")})
    WINDOW original AS (PARTITION BY {PAIR_KEYS}, streak_no)
    QUALIFY payment_type IS DISTINCT FROM 'dispute'
)
{streaks("remaining", "min(origin) AS revised_from")}"""
