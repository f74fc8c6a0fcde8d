"""DuckDB reference queries for the data preparation jobs."""

from kerbline.plans.inputs_sql import (
    SHARED_COLUMNS,
    MEASURES_WITHOUT_VISIBILITY,
    STREET_CTES,
    TRIP_CTES,
    nearest_hour,
)

TRIPS_WITH_ZONES_AND_WEATHER = f"""
WITH {TRIP_CTES}
SELECT trip_id, pickup_borough, pickup_zone_name, pickup_service_zone, dropoff_borough,
       dropoff_zone_name, dropoff_service_zone, weather_hour, temperature, snowfall, showers, rain,
       visibility, precipitation, wind_speed_10m
FROM joined
"""

TRIPS_WITH_PLACES = f"""
WITH {STREET_CTES}
SELECT trip_id, p.zone_name AS pickup_zone_name, p.place AS pickup_place,
       d.zone_name AS dropoff_zone_name, d.place AS dropoff_place
FROM trips
JOIN zone_places p ON p.zone_id = pickup_zone_id
JOIN zone_places d ON d.zone_id = dropoff_zone_id
"""

TRIPS_WITHOUT_WRAPAROUND = f"""
SELECT trip_id, hour({nearest_hour("pickup_ts")})::INT AS pickup_hour,
       hour({nearest_hour("dropoff_ts")})::INT AS dropoff_hour
FROM trips
WHERE (pickup_hour > dropoff_hour) IS NOT TRUE
"""

ENRICHED_TRIPS = f"WITH {TRIP_CTES} SELECT * EXCLUDE file_month FROM enriched"

FULL_FEATURES = f"""
WITH {TRIP_CTES}
SELECT * EXCLUDE (file_month, pickup_ts, dropoff_ts),
       month(pickup_ts)::FLOAT AS pickup_month, day(pickup_ts)::FLOAT AS pickup_day,
       (hour(pickup_ts) * 60 + minute(pickup_ts))::FLOAT AS pickup_minutes_after_midnight,
       month(dropoff_ts)::FLOAT AS dropoff_month, day(dropoff_ts)::FLOAT AS dropoff_day,
       (hour(dropoff_ts) * 60 + minute(dropoff_ts))::FLOAT AS dropoff_minutes_after_midnight
FROM cleaned
"""

BASIC_FEATURES = f"""
WITH {TRIP_CTES}
SELECT * FROM (
    SELECT trip_id, {SHARED_COLUMNS}, hour(weather_hour)::INT AS pickup_hour,
           hour(dropoff_ts)::INT AS dropoff_hour
    FROM joined
)
WHERE COLUMNS(*) IS NOT NULL
"""

FEATURE_MATRIX = f"""
SELECT trip_id, duration_h AS label, distance_mi, rate_code::DOUBLE AS rate_code,
       congestion_surcharge, pickup_zone_id::DOUBLE AS pickup_zone_id,
       (dense_rank() OVER (ORDER BY pickup_borough) - 1)::DOUBLE AS pickup_borough_code,
       dropoff_zone_id::DOUBLE AS dropoff_zone_id,
       (dense_rank() OVER (ORDER BY dropoff_borough) - 1)::DOUBLE AS dropoff_borough_code,
       avg_speed, {MEASURES_WITHOUT_VISIBILITY},
       pickup_hour::DOUBLE AS pickup_hour, dropoff_hour::DOUBLE AS dropoff_hour
FROM ({BASIC_FEATURES})
"""

NUMBERED_TRIPS = """
SELECT trip_id, row_number() OVER (ORDER BY pickup_ts NULLS LAST, trip_id) - 1 AS row_id, pickup_ts
FROM trips
"""
