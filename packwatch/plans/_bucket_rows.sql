-- Series rows in each 30-day bucket of both grids, ids 0 .. floor((max x_c - 15) / 30).
WITH c AS (SELECT *, max(x_c) OVER (PARTITION BY vin, cell) AS mx FROM {{_context}} q),
b AS (
  SELECT vin, cell, 1 AS grid, CAST(floor(x_c / 30) AS INTEGER) AS id, x_c, value, date, mileage, mx FROM c
  UNION ALL
  SELECT vin, cell, 2, CAST(floor((x_c - 15) / 30) AS INTEGER), x_c, value, date, mileage, mx FROM c WHERE x_c >= 15
)
SELECT * FROM b WHERE mx >= 15 AND id <= floor((mx - 15) / 30)
