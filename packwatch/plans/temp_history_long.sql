-- Wide daily temperature history unpivoted to one row per probe.
SELECT vin, CAST(date AS DATE) AS date, pt, probe, value, startMileage, endMileage, num
FROM (SELECT *, unnest(range(1, 17)) AS probe, unnest([avg1, avg2, avg3, avg4, avg5, avg6, avg7, avg8, avg9, avg10, avg11, avg12, avg13, avg14, avg15, avg16]) AS value FROM temp_history) u
WHERE value IS NOT NULL
