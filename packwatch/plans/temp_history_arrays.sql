-- The probe columns of the temperature history as an array up to the last value.
WITH a AS (
  SELECT *, [avg1, avg2, avg3, avg4, avg5, avg6, avg7, avg8, avg9, avg10, avg11, avg12, avg13, avg14, avg15, avg16] AS probes
  FROM temp_history
)
SELECT vin, date, startMileage, endMileage, num,
       probes[1:coalesce(list_max([CASE WHEN probes[i] IS NOT NULL THEN i END FOR i IN range(1, 17)]), 0)] AS delta_temp, pt
FROM a
