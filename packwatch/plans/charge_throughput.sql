-- Charge moved per vehicle-day as a percentage of nominal capacity.
WITH m AS (
  SELECT f.vin, f.day,
         coalesce(f.current_a * coalesce(date_diff('second',
             lag(f.ts) OVER (PARTITION BY f.vin, f.pt ORDER BY f.rowkey), f.ts), 0)
             / r.capacity_ah / 3600 * 100, 0.0) AS c
  FROM {{_distinct_frames}} f LEFT JOIN {{_rules}} r ON r.model = f.model
)
SELECT vin, day,
       coalesce(sum(c) FILTER (WHERE c > 0), 0.0) AS discharged_pct,
       coalesce(-sum(c) FILTER (WHERE c < 0), 0.0) AS charged_pct,
       coalesce(sum(c) FILTER (WHERE c > 0), 0.0) - coalesce(-sum(c) FILTER (WHERE c < 0), 0.0) AS net_pct,
       count(*) AS frames
FROM m GROUP BY vin, day
