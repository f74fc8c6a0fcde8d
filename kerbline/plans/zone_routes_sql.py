"""DuckDB SQL equivalents of the zone distance and trip detour jobs."""

from kerbline.plans.inputs_sql import (
    GREAT_CIRCLE_M,
    SHORTEST_DISTANCES_CTE,
    STREET_CTES,
    TRIP_CTES,
    place_key,
)

ZONE_DISTANCES = f"""
WITH RECURSIVE {STREET_CTES},
zone_spots AS (
    SELECT zone_id, lat, lon
    FROM zone_places JOIN places ON place_key = {place_key("place")}
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY place_id) = 1
),
sources AS (
    SELECT zone_id, min({{distance_m: {GREAT_CIRCLE_M}, id: node_id}}).id AS source
    FROM zone_spots p, junctions n
    WHERE area = 'Quillhaven'
    GROUP BY zone_id
),
{SHORTEST_DISTANCES_CTE}
SELECT o.zone_id AS pickup_zone_id, d.zone_id AS dropoff_zone_id, o.source AS origin_node,
       d.source AS destination_node, mm / 1000 AS road_m
FROM sources o
JOIN sources d ON true
LEFT JOIN reached ON reached.source = o.source AND node_id = d.source
"""

TRIP_DETOURS = f"""
WITH {TRIP_CTES}
SELECT trip_id, pickup_zone_id, dropoff_zone_id, distance_mi * 1609.344 AS metered_m, road_m,
       metered_m / road_m AS detour_ratio
FROM cleaned JOIN ({ZONE_DISTANCES}) USING (pickup_zone_id, dropoff_zone_id)
WHERE road_m > 0
"""
