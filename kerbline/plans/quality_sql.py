"""DuckDB reference queries for the data quality reports."""

from kerbline.plans.inputs_sql import STREET_CTES, TRIP_CTES, place_key

TRIP_PROFILE = f"""
WITH {TRIP_CTES},
missing AS (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (duration_us, duration_s, duration_h,
                                                   weather_hour)))
        FROM raw_trips
    )
    ON COLUMNS(*) INTO NAME item VALUE n
),
checks AS (
    SELECT unnest(['negative_fare', 'negative_duration', 'missing_extra', 'negative_extra'])
               AS item,
           unnest([fare_amount < 0, duration_s < 0, extra IS NULL, extra < 0]) AS holds
    FROM raw_trips
)
SELECT 'shape' AS section, 'rows' AS item, count(*)::DOUBLE AS value FROM trips
UNION ALL SELECT 'shape', 'columns', count(*) FROM missing
UNION ALL SELECT 'missing', item, n FROM missing
UNION ALL SELECT 'check_true', item, count(*) FILTER (holds) FROM checks GROUP BY item
UNION ALL SELECT 'check_false', item, count(*) FILTER (holds IS NOT TRUE) FROM checks GROUP BY item
UNION ALL SELECT 'duration', 'mean_s', avg(duration_s) FROM raw_trips
UNION ALL SELECT 'duration', 'stddev_s', stddev_samp(duration_s) FROM raw_trips
UNION ALL SELECT 'top_route', route, trips FROM route_counts WHERE rank <= 10
UNION ALL
SELECT 'congestion_surcharge', replace(printf('%.2f', congestion_surcharge), '-0.00', '0.00'),
       count(*)
FROM raw_trips
WHERE congestion_surcharge IS NOT NULL
GROUP BY 2
"""

UNDEFINED_SPEEDS = f"""
WITH {TRIP_CTES}
SELECT trip_id, distance_mi, duration_us,
       CASE WHEN duration_us IS NULL OR isfinite(distance_mi) IS NOT TRUE THEN 'missing_input'
            WHEN duration_us = 0 THEN 'zero_duration'
            WHEN distance_mi = 0 THEN 'zero_distance'
            ELSE 'rounds_to_zero' END AS reason
FROM timed_trips
WHERE avg_speed IS NULL
"""

FAILED_CHECKS_PER_MONTH_AND_VENDOR = f"""
WITH {TRIP_CTES}
SELECT file_month, vendor_id, count(*) AS trips,
       count(*) FILTER (fare_amount < 0) AS negative_fares,
       count(*) FILTER (extra < 0) AS negative_extras,
       count(*) FILTER (congestion_surcharge < 0) AS negative_surcharges,
       count(*) FILTER (congestion_surcharge IS NULL) AS missing_surcharges,
       count(*) FILTER (duration_us < 0) AS negative_durations,
       count(*) FILTER (duration_us = 0) AS zero_durations,
       count(*) FILTER (strftime(pickup_ts, '%Y-%m') <> file_month) AS outside_month
FROM raw_trips
GROUP BY file_month, vendor_id
"""

CHARGE_VALUE_COUNTS = f"""
WITH {TRIP_CTES},
charges AS (
    UNPIVOT (
        SELECT congestion_surcharge, extra, tolls_amount, airport_fee, cbd_congestion_fee
        FROM raw_trips
    )
    ON COLUMNS(*) INTO NAME column_name VALUE amount
),
counts AS (
    SELECT column_name, if(amount = 0, 0, amount) AS value, count(*) AS trips
    FROM charges
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY trips DESC, value)::INT AS rank
FROM counts
"""

NEGATIVE_FARE_MATCHES = """
SELECT refund.trip_id, refund.fare_amount, count(ride.trip_id) AS candidates,
       min(ride.trip_id) AS original_trip_id
FROM trips refund
LEFT JOIN trips ride
    ON ride.fare_amount = -refund.fare_amount AND ride.vendor_id = refund.vendor_id
    AND ride.pickup_ts = refund.pickup_ts AND ride.dropoff_ts = refund.dropoff_ts
    AND ride.pickup_zone_id = refund.pickup_zone_id
    AND ride.dropoff_zone_id = refund.dropoff_zone_id
WHERE refund.fare_amount < 0
GROUP BY ALL
"""

DUPLICATE_RECORDS = f"""
WITH {TRIP_CTES},
alike AS (
    SELECT * EXCLUDE (trip_id, file_month), list(trip_id ORDER BY trip_id) AS ids
    FROM raw_trips
    GROUP BY ALL
)
SELECT trip_id, file_month, ids[1] AS first_trip_id, len(ids) AS copies
FROM (SELECT unnest(ids[2:]) AS trip_id, ids FROM alike) JOIN trips USING (trip_id)
"""

ROUTE_DURATION_OUTLIERS = f"""
WITH {TRIP_CTES}
SELECT trip_id, pickup_zone_id, dropoff_zone_id, duration_h,
       avg(duration_h) OVER route AS route_mean_h,
       stddev_samp(duration_h) OVER route AS route_stddev_h
FROM raw_trips
WHERE duration_h IS NOT NULL AND pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
WINDOW route AS (PARTITION BY pickup_zone_id, dropoff_zone_id)
QUALIFY abs(duration_h - route_mean_h) > 3 * route_stddev_h
    AND min(duration_h) OVER route < max(duration_h) OVER route
"""

ALIAS_COVERAGE = f"""
WITH {STREET_CTES},
zone_names AS (SELECT zone_name AS name FROM zones UNION SELECT zone_name FROM zone_aliases),
aliases AS (
    SELECT zone_name, nullif(place, 'N/A') AS place, place_id
    FROM zone_aliases LEFT JOIN places ON place_key = {place_key("place")}
)
SELECT name AS zone_name,
       (SELECT count(*) FROM zones z WHERE z.zone_name = name) AS zones,
       (SELECT count(*) FROM aliases a WHERE a.zone_name = name) AS alias_rows,
       (SELECT count(DISTINCT place) FROM aliases a WHERE a.zone_name = name) AS places,
       (SELECT count(DISTINCT place) FROM aliases a
        WHERE a.zone_name = name AND place_id IS NOT NULL) AS located_places,
       (SELECT count(*) FROM trips JOIN zones z ON zone_id = pickup_zone_id
        WHERE z.zone_name = name) AS pickups
FROM zone_names
WHERE name <> 'N/A'
"""
