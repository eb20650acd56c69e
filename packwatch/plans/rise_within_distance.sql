-- Largest rise within 50 km and 500 km, by brute force over point pairs.
WITH p AS (
  SELECT vin, cell, mileage, date, value,
         row_number() OVER (PARTITION BY vin, cell ORDER BY mileage, date, value) AS rn
  FROM {{_suspect_series}} x WHERE value IS NOT NULL AND mileage IS NOT NULL
),
a AS (
  SELECT vin, cell, mileage, value, rn FROM p
  UNION ALL
  SELECT vin, cell, 0.0, 0.0, 0 FROM p WHERE rn = 1 AND value >= 3
),
r AS (
  SELECT s.vin, s.cell, s.rn,
         max(t.value) FILTER (WHERE round(t.mileage * 10) < round(s.mileage * 10) + 500) - s.value AS r50,
         max(t.value) FILTER (WHERE round(t.mileage * 10) < round(s.mileage * 10) + 5000) - s.value AS r500
  FROM a s JOIN a t ON t.vin = s.vin AND t.cell = s.cell AND t.rn >= s.rn
  GROUP BY s.vin, s.cell, s.rn, s.value
)
SELECT vin, cell, max(r50) AS rise_50km, max(r500) AS rise_500km,
       max(r50) > 3 AS rule3, max(r500) > 10 AS rule4
FROM r GROUP BY vin, cell
