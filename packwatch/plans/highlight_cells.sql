-- Cells worth charting per vehicle.
WITH c AS (
  SELECT vin, cell, max(value) AS max_value, avg(abs(value)) AS mean_abs
  FROM {{_cell_points}} q WHERE value IS NOT NULL GROUP BY vin, cell
),
m AS (
  SELECT *, max(CASE WHEN max_value > 5 THEN 1 ELSE 0 END) OVER (PARTITION BY vin) AS any_hot,
         row_number() OVER (PARTITION BY vin ORDER BY mean_abs DESC NULLS LAST, cell) AS rk
  FROM c
)
SELECT vin, cell, max_value, mean_abs FROM m
WHERE CASE WHEN any_hot = 1 THEN max_value > 5 ELSE rk = 1 AND mean_abs IS NOT NULL END
