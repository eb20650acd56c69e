-- Vehicles with repeated or strong recent probe-temperature imbalance, with their distinct history.
WITH r AS (
  SELECT *, greatest(abs(avg1), abs(avg2), abs(avg3), abs(avg4), abs(avg5), abs(avg6), abs(avg7), abs(avg8), abs(avg9), abs(avg10), abs(avg11), abs(avg12), abs(avg13), abs(avg14), abs(avg15), abs(avg16)) AS maxDiff
  FROM (SELECT DISTINCT * FROM temp_history WHERE pt < '20260401') h
),
s AS (
  SELECT vin FROM r WHERE pt >= '20260217' AND maxDiff >= 5
  GROUP BY vin HAVING count(*) >= 3 OR max(maxDiff) >= 10
)
SELECT vin, date, startMileage, endMileage, num, avg1, avg2, avg3, avg4, avg5, avg6, avg7, avg8,
       avg9, avg10, avg11, avg12, avg13, avg14, avg15, avg16, maxDiff
FROM r SEMI JOIN s USING (vin)
