-- Quantiles of daily maximum SOC deviation per month and car type, at the exact ranks ceil(q n).
WITH r AS (SELECT *, list_max(delta_soc) AS maxDiff FROM (SELECT DISTINCT * FROM soc_history) h),
g AS (
  SELECT substr(date, 1, 7) AS month, car_type, count(*) AS n, list_sort(list(maxDiff)) AS v
  FROM r WHERE maxDiff IS NOT NULL GROUP BY ALL
)
SELECT month, car_type, n,
       v[CAST(greatest(ceil(0.5 * n), 1) AS INTEGER)] AS p50,
       v[CAST(greatest(ceil(0.9 * n), 1) AS INTEGER)] AS p90,
       v[CAST(greatest(ceil(0.99 * n), 1) AS INTEGER)] AS p99
FROM g
