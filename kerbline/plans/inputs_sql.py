"""DuckDB common table expressions (CTEs) and helpers shared by the other ``*_sql`` modules."""


def nearest_hour(ts_expr: str) -> str:
    """Return SQL that rounds ``ts_expr`` to the nearest hour, using round-half-to-even."""
    return f"make_timestamp(round_even(epoch_us({ts_expr}) / 3.6e9, 0)::BIGINT * 3600000000)"


def place_key(name_expr: str) -> str:
    """Return SQL that normalizes a place name for use as a join key."""
    return f"nullif(regexp_replace(trim(lower({name_expr}), ' '), ', tarnmark, ovrenia$', ''), '')"


def nan_to_null_sql(columns: str) -> str:
    """Return a select list that replaces NaN with null in the whitespace-separated ``columns``."""
    return ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns.split()
    )


_AMOUNT_COLUMNS = """distance_mi fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge
    total_amount congestion_surcharge airport_fee cbd_congestion_fee"""
_MEASURE_COLUMNS = (
    "temperature snowfall showers rain visibility precipitation wind_speed_10m"
)

MEASURES_WITHOUT_VISIBILITY = (
    "temperature, snowfall, showers, rain, precipitation, wind_speed_10m"
)
FARE_COLUMNS = "fare_amount, extra, tolls_amount, airport_fee, cbd_congestion_fee"
SHARED_COLUMNS = f"""duration_h, distance_mi, rate_code, congestion_surcharge, pickup_zone_id,
    pickup_borough, dropoff_zone_id, dropoff_borough, avg_speed, {MEASURES_WITHOUT_VISIBILITY}"""
ENRICHED_COLUMNS = f"{SHARED_COLUMNS}, {FARE_COLUMNS}, pickup_ts, dropoff_ts"

# One CTE per pipeline stage, from raw trips to cleaned features.
TRIP_CTES = f"""
raw_trips AS (
    SELECT * REPLACE ({nan_to_null_sql(_AMOUNT_COLUMNS)}),
           epoch_us(dropoff_ts) - epoch_us(pickup_ts) AS duration_us,
           duration_us / 1e6 AS duration_s,
           duration_s / 3600 AS duration_h,
           {nearest_hour("pickup_ts")} AS weather_hour
    FROM trips
),
timed_trips AS (
    SELECT *, round_even(distance_mi / nullif(duration_h, 0) * 100, 0) / 100 AS speed,
           CASE WHEN isfinite(speed) AND speed <> 0 THEN speed END AS avg_speed
    FROM raw_trips
),
named_zones AS (
    SELECT zone_id, nullif(borough, 'N/A') AS borough, nullif(zone_name, 'N/A') AS zone_name,
           nullif(service_zone, 'N/A') AS service_zone
    FROM zones
),
hourly AS (SELECT * REPLACE ({nan_to_null_sql(_MEASURE_COLUMNS)}) FROM weather),
joined AS (
    SELECT t.*, hourly.*,
           p.borough AS pickup_borough, d.borough AS dropoff_borough,
           p.zone_name AS pickup_zone_name, d.zone_name AS dropoff_zone_name,
           p.service_zone AS pickup_service_zone, d.service_zone AS dropoff_service_zone
    FROM timed_trips t
    LEFT JOIN named_zones p ON p.zone_id = pickup_zone_id
    LEFT JOIN named_zones d ON d.zone_id = dropoff_zone_id
    LEFT JOIN hourly ON weather_ts = weather_hour
),
enriched AS (
    SELECT * FROM (SELECT trip_id, {ENRICHED_COLUMNS}, file_month FROM joined)
    WHERE COLUMNS(*) IS NOT NULL
),
paid AS (SELECT * FROM enriched WHERE fare_amount >= 0),
bounds AS (
    SELECT avg(duration_h) AS mean, stddev_samp(duration_h) AS deviation,
           min(duration_h) = max(duration_h) AS is_constant
    FROM paid
),
ordinary AS (
    SELECT paid.* FROM paid, bounds WHERE is_constant OR abs(duration_h - mean) <= 3 * deviation
),
forwards AS (SELECT * FROM ordinary WHERE duration_h >= 0),
cleaned AS (SELECT * FROM forwards WHERE congestion_surcharge >= 0),
route_counts AS (
    SELECT pickup_zone_id, dropoff_zone_id, pickup_zone_id || ' - ' || dropoff_zone_id AS route,
           count(*) AS trips,
           row_number() OVER (ORDER BY count(*) DESC, pickup_zone_id, dropoff_zone_id) AS rank
    FROM trips
    WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
    GROUP BY pickup_zone_id, dropoff_zone_id
)"""

# Places, the drivable road graph, and the inputs for snapping requests and zones to junctions.
STREET_CTES = f"""
places AS (
    SELECT {place_key("place")} AS place_key, place_id, lat, lon
    FROM gazetteer
    WHERE NOT isnan(lat) AND NOT isnan(lon)
    QUALIFY row_number() OVER (PARTITION BY place_key ORDER BY place_id) = 1
),
zone_places AS (
    SELECT DISTINCT zone_id, zone_name, place
    FROM zones JOIN zone_aliases USING (zone_name)
    WHERE zone_name <> 'N/A' AND place <> 'N/A'
),
segments AS (
    SELECT a.area, src, dst, first(edge_key ORDER BY e.length_m, edge_key) AS edge_key,
           min(e.length_m) AS length_m, count(DISTINCT edge_key) AS parallel_edges,
           round(min(e.length_m) * 1000)::BIGINT AS length_mm
    FROM road_edges e
    JOIN road_nodes a ON a.node_id = src
    JOIN road_nodes b ON b.node_id = dst AND b.area = a.area
    WHERE network_type = 'drive' AND isfinite(e.length_m) AND e.length_m > 0
    GROUP BY a.area, src, dst
),
junctions AS (
    SELECT * FROM road_nodes WHERE node_id IN (SELECT unnest([src, dst]) FROM segments)
),
requests AS (SELECT DISTINCT * FROM route_requests),
request_ends AS (
    SELECT * FROM (
        SELECT request_id, requested_at, area, unnest(['origin', 'destination']) AS role,
               unnest([origin, destination]) AS typed
        FROM requests
    )
    LEFT JOIN places ON place_key = {place_key("typed")}
)"""

# Haversine distance in metres between the rows aliased "p" and "n".
GREAT_CIRCLE_M = """2 * 6371009 * asin(sqrt(least(1, sin(radians(n.lat - p.lat) / 2) ** 2
    + cos(radians(p.lat)) * cos(radians(n.lat)) * sin(radians(n.lon - p.lon) / 2) ** 2)))"""

# Shortest-path distance in millimetres from each node in "sources" to every reachable junction.
SHORTEST_DISTANCES_CTE = """
reached(source, node_id, mm) USING KEY (source, node_id) AS (
    SELECT DISTINCT source, source, 0::BIGINT FROM sources
    UNION ALL
    SELECT here.source, dst, min(here.mm + length_mm)
    FROM reached here
    JOIN segments ON src = here.node_id
    LEFT JOIN recurring.reached known ON known.source = here.source AND known.node_id = dst
    WHERE known.mm IS NULL OR here.mm + length_mm < known.mm
    GROUP BY here.source, dst
)"""
