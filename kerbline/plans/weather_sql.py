"""DuckDB SQL equivalents of the weather jobs."""

from kerbline.plans.inputs_sql import MEASURES_WITHOUT_VISIBILITY, TRIP_CTES

ALL_MEASURES = (
    "temperature, snowfall, showers, rain, visibility, precipitation, wind_speed_10m"
)

# Parse and validate the raw payloads, then deduplicate to the latest reading per point and hour.
PAYLOAD_CTES = r"""
answers AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document,
           json_extract(document, ['$.hourly.time', '$.hourly.temperature_2m', '$.hourly.snowfall',
                                   '$.hourly.showers', '$.hourly.rain', '$.hourly.visibility',
                                   '$.hourly.precipitation', '$.hourly.wind_speed_10m']) AS fields,
           list_transform(fields, lambda field: json_extract(field, '$[*]')) AS arrays
    FROM weather_payloads
),
cells AS (
    SELECT payload_id, (place - 1)::INT AS position, cell[1] ->> '$' AS written,
           cell[2:] AS measures
    FROM (
        SELECT payload_id, generate_subscripts(arrays[1], 1) AS place,
               [unnest(arrays[1]), unnest(arrays[2]), unnest(arrays[3]), unnest(arrays[4]),
                unnest(arrays[5]), unnest(arrays[6]), unnest(arrays[7]), unnest(arrays[8])] AS cell
        FROM answers
    )
),
spoilt AS (
    SELECT payload_id FROM cells
    WHERE (strftime(try_strptime(written, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = written)
              IS NOT TRUE
        OR len(list_filter(measures, lambda measure:
                   json_type(measure) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))) > 0
),
judged AS (
    SELECT *,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN json_type(document, '$.hourly') IS DISTINCT FROM 'OBJECT' THEN 'no_hourly'
                WHEN len(list_filter(fields, lambda field: json_type(field) = 'ARRAY')) < 8
                    THEN 'missing_array'
                WHEN list_unique(list_transform(arrays, lambda items: len(items))) > 1 THEN 'uneven'
                WHEN payload_id IN (SELECT payload_id FROM spoilt) THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM answers
),
readings AS (
    SELECT payload_id, position, lat, lon, fetched_at,
           try_strptime(written, '%Y-%m-%dT%H:%M') AS weather_ts,
           try_cast(measures AS DOUBLE[]) AS m,
           m[1] AS temperature, m[2] AS snowfall, m[3] AS showers, m[4] AS rain,
           m[5] AS visibility, m[6] AS precipitation, m[7] AS wind_speed_10m
    FROM judged JOIN cells USING (payload_id)
    WHERE status = 'ok'
),
newest AS (
    SELECT *, count(*) OVER (PARTITION BY lat, lon, weather_ts) AS versions
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY lat, lon, weather_ts ORDER BY fetched_at DESC, payload_id DESC, position DESC
    ) = 1
)"""

PAYLOAD_STATUSES = f"""
WITH {PAYLOAD_CTES}
SELECT payload_id, status, CASE WHEN status = 'ok' THEN len(arrays[1])::INT END AS readings
FROM judged
"""

HOURLY_READINGS = f"""
WITH {PAYLOAD_CTES}
SELECT payload_id, position, lat, lon, weather_ts, {ALL_MEASURES} FROM readings
"""

CITY_WEATHER = f"""
WITH {PAYLOAD_CTES}
SELECT weather_ts, {ALL_MEASURES}
FROM newest
WHERE lat = 40.7128 AND lon = -74.0060 AND weather_ts::DATE BETWEEN '2025-01-01' AND '2025-01-31'
"""

LATEST_READINGS = f"""
WITH {PAYLOAD_CTES}
SELECT lat, lon, weather_ts, payload_id, fetched_at, {ALL_MEASURES} FROM newest
"""

SOURCE_DIFFERENCES = f"""
WITH {TRIP_CTES}, {PAYLOAD_CTES},
served AS (
    SELECT weather_ts, measure, served
    FROM newest UNPIVOT INCLUDE NULLS (served FOR measure IN ({ALL_MEASURES}))
    WHERE lat = 40.7128 AND lon = -74.0060
),
kept AS (SELECT * FROM hourly UNPIVOT (kept FOR measure IN ({ALL_MEASURES})))
SELECT measure, count(served - kept) AS compared_hours,
       count(*) FILTER (served <> kept) AS differing_hours,
       avg(abs(served - kept)) AS mean_difference, max(abs(served - kept)) AS max_difference,
       count(served) FILTER (kept IS NULL) AS fillable_hours
FROM served s LEFT JOIN kept k USING (weather_ts, measure)
GROUP BY measure
"""

WEATHER_GAPS = f"""
WITH {TRIP_CTES},
uncovered AS (
    SELECT weather_hour, count(weather_ts) = 0 AS is_absent, count(*) AS trips,
           weather_hour - to_hours(row_number() OVER (ORDER BY weather_hour)) AS stretch
    FROM joined
    WHERE weather_hour IS NOT NULL AND list_count([{MEASURES_WITHOUT_VISIBILITY}]) < 6
    GROUP BY weather_hour
)
SELECT min(weather_hour) AS first_hour, max(weather_hour) AS last_hour, count(*) AS hours,
       count(*) FILTER (is_absent) AS absent_hours, sum(trips)::BIGINT AS trips
FROM uncovered
GROUP BY stretch
"""
