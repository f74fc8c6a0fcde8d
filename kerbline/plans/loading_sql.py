"""DuckDB reference query for the incremental monthly load."""

from kerbline.plans.inputs_sql import TRIP_CTES

TRIPS_PER_DELIVERY_AND_DAY = f"""
WITH {TRIP_CTES}
SELECT file_month, pickup_ts::DATE AS pickup_date, count(*) AS trips,
       avg(duration_h) AS mean_duration_h
FROM enriched
GROUP BY ALL
"""
