-- Stored SOC history with every (pt, car_type) partition of the fresh features replaced.
WITH n AS (
  SELECT vin, date, startMileage, endMileage, num, delta_soc, car_type, replace(date, '-', '') AS pt
  FROM {{soc_daily_features}} d WHERE date BETWEEN '2025-12-02' AND '2026-03-31'
)
SELECT vin, date, startMileage, endMileage, num, delta_soc, car_type, pt FROM soc_history h
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.pt = h.pt AND n.car_type IS NOT DISTINCT FROM h.car_type)
UNION ALL
SELECT * FROM n
