"""DuckDB reference queries for the shortest distances of route requests."""

from kerbline.plans.inputs_sql import (
    GREAT_CIRCLE_M,
    SHORTEST_DISTANCES_CTE,
    STREET_CTES,
)

_JOURNEY_CTES = f"""
snapped AS (
    SELECT request_id, role, min({{distance_m: {GREAT_CIRCLE_M}, id: node_id}}).id AS node_id
    FROM request_ends p JOIN junctions n USING (area)
    WHERE place_id IS NOT NULL
    GROUP BY request_id, role
),
journeys AS (
    SELECT request_id, area, min(node_id) FILTER (role = 'origin') AS origin_node,
           min(node_id) FILTER (role = 'destination') AS destination_node
    FROM requests LEFT JOIN snapped USING (request_id)
    GROUP BY request_id, area
)"""

REQUEST_OUTCOMES = f"""
WITH RECURSIVE {STREET_CTES}, {_JOURNEY_CTES},
sources AS (SELECT origin_node AS source FROM journeys WHERE origin_node IS NOT NULL),
{SHORTEST_DISTANCES_CTE}
SELECT request_id,
       CASE WHEN (area IN (SELECT area FROM segments)) IS NOT TRUE THEN 'no_network'
            WHEN origin_node IS NULL THEN 'unknown_origin'
            WHEN destination_node IS NULL THEN 'unknown_destination'
            WHEN origin_node = destination_node THEN 'same_node'
            WHEN mm IS NULL THEN 'unreachable'
            ELSE 'routed' END AS outcome,
       origin_node, destination_node, mm / 1000 AS shortest_m
FROM journeys LEFT JOIN reached ON source = origin_node AND node_id = destination_node
"""

DISTANCES_FROM_BUSIEST_ORIGIN = f"""
WITH RECURSIVE {STREET_CTES}, {_JOURNEY_CTES},
sources AS (
    SELECT area, origin_node AS source
    FROM journeys
    WHERE origin_node IS NOT NULL
    GROUP BY area, origin_node
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, origin_node) = 1
),
{SHORTEST_DISTANCES_CTE}
SELECT area, source AS source_node, node_id, mm / 1000 AS distance_m
FROM sources JOIN reached USING (source)
"""
