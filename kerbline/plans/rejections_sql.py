"""DuckDB reference queries for the rejected trip reports."""

from kerbline.plans.inputs_sql import (
    ENRICHED_COLUMNS,
    FARE_COLUMNS,
    MEASURES_WITHOUT_VISIBILITY,
    TRIP_CTES,
)

_TABLE_AFTER_STAGE = {
    "raw": "raw_trips",
    "complete": "enriched",
    "fare": "paid",
    "outliers": "ordinary",
    "duration": "forwards",
    "surcharge": "cleaned",
}
_STAGE_METRICS = " UNION ALL ".join(
    f"""SELECT {step} AS step, '{stage}' AS stage, count(*) AS rows_left,
               avg(duration_h) AS mean_duration_h, stddev_samp(duration_h) AS stddev_duration_h
        FROM {table}"""
    for step, (stage, table) in enumerate(_TABLE_AFTER_STAGE.items(), 1)
)

CLEANING_FUNNEL = f"""
WITH {TRIP_CTES}
SELECT step, stage, rows_left,
       coalesce(lag(rows_left) OVER (ORDER BY step) - rows_left, 0) AS rows_dropped,
       mean_duration_h, stddev_duration_h
FROM ({_STAGE_METRICS})
"""

REJECTED_TRIPS = f"""
WITH {TRIP_CTES}
SELECT trip_id, file_month,
       CASE WHEN list_count([duration_h, distance_mi, rate_code, congestion_surcharge,
                             pickup_zone_id, dropoff_zone_id, {FARE_COLUMNS}]) < 11
                 THEN 'missing_value'
            WHEN avg_speed IS NULL THEN 'undefined_speed'
            WHEN pickup_borough IS NULL OR dropoff_borough IS NULL THEN 'no_borough'
            WHEN list_count([{MEASURES_WITHOUT_VISIBILITY}]) < 6 THEN 'no_weather'
            WHEN trip_id NOT IN (SELECT trip_id FROM paid) THEN 'negative_fare'
            WHEN trip_id NOT IN (SELECT trip_id FROM ordinary) THEN 'duration_outlier'
            WHEN trip_id NOT IN (SELECT trip_id FROM forwards) THEN 'negative_duration'
            ELSE 'negative_surcharge' END AS reason
FROM joined ANTI JOIN cleaned USING (trip_id)
"""

MISSING_AFTER_JOINS = f"""
WITH {TRIP_CTES},
gaps AS (
    SELECT *, count(*) FILTER (is_missing) OVER (PARTITION BY trip_id) AS gaps_in_trip
    FROM (
        UNPIVOT (
            SELECT trip_id, COLUMNS(* EXCLUDE trip_id) IS NULL
            FROM (SELECT trip_id, {ENRICHED_COLUMNS} FROM joined)
        )
        ON COLUMNS(* EXCLUDE trip_id) INTO NAME column_name VALUE is_missing
    )
)
SELECT column_name, count(*) FILTER (is_missing) AS missing_rows,
       count(*) FILTER (is_missing AND gaps_in_trip = 1) AS only_missing_rows
FROM gaps
GROUP BY column_name
"""
