-- Per-probe series of screened vehicles, only probes present on every row of the vehicle.
WITH l AS (
  SELECT vin, CAST(date AS DATE) AS date, unnest(range(1, 17)) AS probe, unnest([avg1, avg2, avg3, avg4, avg5, avg6, avg7, avg8, avg9, avg10, avg11, avg12, avg13, avg14, avg15, avg16]) AS value
  FROM {{temp_candidate_screen}} c
)
SELECT vin, date, CAST(probe AS INTEGER) AS probe, value FROM l
QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY vin, probe)
