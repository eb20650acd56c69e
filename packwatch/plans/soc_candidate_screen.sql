-- Vehicles with repeated or strong recent SOC imbalance, with their whole distinct history.
WITH r AS (
  SELECT *, list_max(delta_soc) AS maxDiff
  FROM (SELECT DISTINCT * FROM soc_history WHERE pt < '20260401') h
),
s AS (
  SELECT vin FROM r WHERE pt >= '20260217' AND maxDiff >= 5
  GROUP BY vin HAVING count(*) >= 3 OR max(maxDiff) >= 10
)
SELECT vin, date, startMileage, endMileage, num, delta_soc, car_type, maxDiff
FROM r SEMI JOIN s USING (vin)
