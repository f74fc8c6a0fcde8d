"""DuckDB reference query for the route-mean baseline that models are compared against."""

from kerbline.plans.inputs_sql import TRIP_CTES

ROUTE_MEAN_ERRORS = f"""
WITH {TRIP_CTES},
divided AS (
    SELECT *, if(file_month = (SELECT max(file_month) FROM trips), 'test', 'train') AS split
    FROM cleaned
),
predicted AS (
    SELECT split, duration_h, avg(duration_h) FILTER (split = 'train') OVER () AS overall,
           avg(duration_h) FILTER (split = 'train')
               OVER (PARTITION BY pickup_zone_id, dropoff_zone_id) AS of_route
    FROM divided
)
SELECT split, count(*) AS trips, avg(duration_h) AS label_mean_h,
       stddev_samp(duration_h) AS label_stddev_h,
       sqrt(avg((duration_h - coalesce(of_route, overall)) ** 2)) AS rmse_h,
       avg(abs(duration_h - coalesce(of_route, overall))) AS mae_h,
       sqrt(avg((duration_h - overall) ** 2)) AS mean_only_rmse_h,
       avg(abs(duration_h - overall)) AS mean_only_mae_h
FROM predicted
GROUP BY split
"""
