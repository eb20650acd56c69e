-- Fresh daily temperature features in place of the stored rows of their days.
WITH fresh AS (
  SELECT vin, date, startMileage, endMileage, num,
         delta_temp[1] AS avg1, delta_temp[2] AS avg2, delta_temp[3] AS avg3, delta_temp[4] AS avg4, delta_temp[5] AS avg5, delta_temp[6] AS avg6, delta_temp[7] AS avg7, delta_temp[8] AS avg8, delta_temp[9] AS avg9, delta_temp[10] AS avg10, delta_temp[11] AS avg11, delta_temp[12] AS avg12, delta_temp[13] AS avg13, delta_temp[14] AS avg14, delta_temp[15] AS avg15, delta_temp[16] AS avg16,
         replace(date, '-', '') AS pt
  FROM {{temp_daily_features}} f
)
SELECT * FROM fresh
UNION ALL
SELECT vin, date, startMileage, endMileage, num, avg1, avg2, avg3, avg4, avg5, avg6, avg7, avg8, avg9, avg10, avg11, avg12, avg13, avg14, avg15, avg16, pt
FROM temp_history
WHERE pt NOT IN (SELECT pt FROM fresh)
