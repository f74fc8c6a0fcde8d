"""DuckDB reference queries for :mod:`kerbline.plans.traces`."""

from kerbline.plans.streets_sql import DRIVE_NETWORK

_PASSAGE_CTES = f"""
steps AS (SELECT DISTINCT * FROM trip_traces),
passages AS (
    SELECT a.trace_id, a.passed_at, area, src, dst, length_m,
        (epoch_us(b.passed_at) - epoch_us(a.passed_at)) / 3.6e9 AS hours,
        hour(a.passed_at)::INT AS hour_of_day,
        CASE WHEN coalesce(isnan(snowfall) OR isnan(precipitation), true) THEN 'unknown'
            WHEN snowfall > 0 THEN 'snow' WHEN precipitation > 0 THEN 'rain' ELSE 'dry'
        END AS condition
    FROM steps a
    JOIN steps b ON b.trace_id = a.trace_id AND b.step = a.step + 1 AND b.passed_at > a.passed_at
    JOIN ({DRIVE_NETWORK}) ON src = a.node_id AND dst = b.node_id
    LEFT JOIN weather
        ON epoch_us(weather_ts) = round_even(epoch_us(a.passed_at) / 3.6e9, 0)::BIGINT * 3600000000)
"""

_OUTLIER_FILTER = """
QUALIFY NOT coalesce(abs(hours / length_m - avg(hours / length_m) OVER ())
    > 3 * nullif(stddev_samp(hours / length_m) OVER (), 0), false)
"""
_SPEED = "sum(length_m) / 1000 / sum(hours)"

STREET_SPEEDS = f"""
WITH {_PASSAGE_CTES}, kept AS (SELECT * FROM passages {_OUTLIER_FILTER})
SELECT area, src, dst, hour_of_day, condition, count(*) AS passages, {_SPEED} AS speed_kmh
FROM kept GROUP BY ALL
"""

HELD_OUT_DRIVING_TIMES = f"""
WITH {_PASSAGE_CTES},
past AS (
    SELECT trace_id FROM passages GROUP BY trace_id
    QUALIFY row_number() OVER (ORDER BY min(passed_at), trace_id) <= count(*) OVER () * 4 // 5),
kept AS (SELECT * FROM passages SEMI JOIN past USING (trace_id) {_OUTLIER_FILTER}),
by_moment AS (
    SELECT src, dst, hour_of_day, condition, {_SPEED} AS at_moment FROM kept GROUP BY ALL),
by_edge AS (SELECT src, dst, {_SPEED} AS of_edge FROM kept GROUP BY ALL),
later AS (
    SELECT *, (SELECT {_SPEED} FROM kept) AS overall FROM passages ANTI JOIN past USING (trace_id))
SELECT trace_id, count(*) AS passages, sum(length_m) AS length_m, sum(hours) AS actual_h,
    sum(length_m / 1000 / coalesce(at_moment, of_edge, overall)) AS predicted_h,
    sum(length_m / 1000 / overall) AS length_only_h
FROM later
LEFT JOIN by_moment USING (src, dst, hour_of_day, condition)
LEFT JOIN by_edge USING (src, dst)
GROUP BY trace_id
"""
