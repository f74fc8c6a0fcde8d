"""Brute-force DuckDB reference queries for the street network and geocoding jobs."""

from kerbline.plans.inputs_sql import GREAT_CIRCLE_M, STREET_CTES, place_key

DRIVE_NETWORK = f"WITH {STREET_CTES} SELECT * EXCLUDE length_mm FROM segments"

LOCATED_REQUEST_ENDS = f"""
WITH {STREET_CTES}
SELECT request_id, role, place_id, lat, lon FROM request_ends
"""

UNLOCATED_NAMES = f"""
WITH {STREET_CTES}
SELECT {place_key("typed")} AS name, count(*) FILTER (role = 'origin') AS as_origin,
       count(*) FILTER (role = 'destination') AS as_destination,
       max(requested_at) AS last_requested_at
FROM request_ends
WHERE place_id IS NULL AND name IS NOT NULL
GROUP BY name
"""

NEAREST_NODES = f"""
SELECT place_id, nearest.node_id, nearest.distance_m
FROM (
    SELECT place_id, min({{distance_m: {GREAT_CIRCLE_M}, node_id: node_id}}) AS nearest
    FROM gazetteer p, road_nodes n
    WHERE isfinite(p.lat) AND isfinite(p.lon)
    GROUP BY place_id
)
"""

_COMPONENTS_SELECT = """
SELECT *, component_id = first(component_id) OVER (
              PARTITION BY area ORDER BY component_size DESC, component_id) AS is_largest
FROM (
    SELECT node_id, area, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
    FROM members JOIN junctions USING (node_id)
)
"""

WEAK_COMPONENTS = f"""
WITH RECURSIVE {STREET_CTES},
members(node_id, component_id) USING KEY (node_id) AS (
    SELECT node_id, node_id FROM junctions
    UNION ALL
    SELECT dst, min(here.component_id)
    FROM members here
    JOIN (SELECT src, dst FROM segments UNION SELECT dst, src FROM segments) ON src = here.node_id
    JOIN recurring.members known ON known.node_id = dst
    WHERE here.component_id < known.component_id
    GROUP BY dst
)
{_COMPONENTS_SELECT}"""

STRONG_COMPONENTS = f"""
WITH RECURSIVE {STREET_CTES},
reach(source, target) AS (
    SELECT node_id, node_id FROM junctions
    UNION SELECT source, dst FROM reach JOIN segments ON src = target
),
members AS (
    SELECT source AS node_id, min(target) AS component_id
    FROM (SELECT source, target FROM reach INTERSECT SELECT target, source FROM reach)
    GROUP BY source
)
{_COMPONENTS_SELECT}"""
