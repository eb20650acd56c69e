-- Daily fleet view of SOC imbalance by car type.
WITH r AS (SELECT *, list_max(delta_soc) AS maxDiff FROM (SELECT DISTINCT * FROM soc_history) h),
v AS (SELECT vin, date, car_type, max(maxDiff) AS m FROM r WHERE maxDiff IS NOT NULL GROUP BY ALL)
SELECT date, car_type, count(*) AS vehicles, count(*) FILTER (WHERE m >= 5) AS over5,
       count(*) FILTER (WHERE m >= 10) AS over10, avg(m) AS mean_max, max(m) AS worst
FROM v GROUP BY date, car_type
