"""DuckDB SQL equivalents of the travel reports."""

from kerbline.plans.inputs_sql import TRIP_CTES, nearest_hour
from kerbline.plans.preparation_sql import FULL_FEATURES

BOROUGH_PAIRS = f"""
WITH {TRIP_CTES}
SELECT pickup_borough, dropoff_borough, count(*) AS trips, avg(duration_h) AS mean_duration_h,
       avg(avg_speed) AS mean_speed
FROM cleaned
GROUP BY ALL
"""

ROUTE_COUNTS = f"WITH {TRIP_CTES} SELECT * FROM route_counts"

TOP_ROUTES = f"""
WITH {TRIP_CTES}
SELECT rank::INT AS rank, * EXCLUDE rank FROM route_counts WHERE rank <= 10
"""

TOP_ROUTES_BY_BOROUGH = f"""
WITH {TRIP_CTES},
counts AS (
    SELECT file_month, pickup_borough, pickup_zone_id, dropoff_zone_id, pickup_zone_name,
           dropoff_zone_name, count(*) AS trips
    FROM joined
    WHERE pickup_borough IS NOT NULL AND dropoff_zone_id IS NOT NULL
    GROUP BY ALL
)
SELECT file_month, pickup_borough,
       row_number() OVER (
           PARTITION BY file_month, pickup_borough
           ORDER BY trips DESC, pickup_zone_id, dropoff_zone_id
       )::INT AS rank,
       * EXCLUDE (file_month, pickup_borough),
       trips / sum(trips) OVER (PARTITION BY file_month, pickup_borough) AS share
FROM counts
QUALIFY rank <= 10
"""

ROUTE_TRAVEL_TIMES = f"""
WITH {TRIP_CTES}
SELECT pickup_zone_id, dropoff_zone_id, hour(pickup_ts)::INT AS hour_of_day, count(*) AS trips,
       avg(duration_h) AS mean_h, quantile_cont(duration_h, 0.5) AS median_h,
       quantile_cont(duration_h, 0.9) AS p90_h
FROM cleaned
GROUP BY ALL
"""

SPEED_BY_WEATHER = f"""
WITH {TRIP_CTES},
speeds AS (
    SELECT pickup_borough,
           CASE WHEN snowfall > 0 THEN 'snow' WHEN precipitation > 0 THEN 'rain' ELSE 'dry' END
               AS condition,
           count(*) AS trips, avg(duration_h) AS mean_duration_h, median(avg_speed) AS median_speed
    FROM cleaned
    GROUP BY ALL
)
SELECT s.*, s.median_speed / nullif(dry.median_speed, 0) AS speed_vs_dry
FROM speeds s
LEFT JOIN speeds dry ON dry.pickup_borough = s.pickup_borough AND dry.condition = 'dry'
"""

HOURLY_ZONE_DEMAND = f"""
WITH {TRIP_CTES},
ends AS (
    SELECT pickup_zone_id AS zone_id, weather_hour, true AS is_pickup FROM raw_trips
    UNION ALL SELECT dropoff_zone_id, {nearest_hour("dropoff_ts")}, false FROM trips
)
SELECT zone_id, weather_hour, count(*) FILTER (is_pickup) AS pickups,
       count(*) FILTER (NOT is_pickup) AS dropoffs, temperature, precipitation
FROM ends LEFT JOIN hourly ON weather_ts = weather_hour
WHERE zone_id IS NOT NULL AND weather_hour IS NOT NULL
GROUP BY ALL
"""

FEATURE_STATISTICS = f"""
WITH numbers AS (
    SELECT duration_h AS label,
           COLUMNS(* EXCLUDE (trip_id, pickup_borough, dropoff_borough))::DOUBLE
    FROM ({FULL_FEATURES})
)
SELECT column_name, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS minimum, max(x) AS maximum,
       nullif(corr(x, label), 'NaN') AS label_correlation
FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE label) INTO NAME column_name VALUE x)
GROUP BY column_name
"""
