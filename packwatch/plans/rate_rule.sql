-- Growth per 100 km since onset for onsets before 3000 km.
WITH o AS (SELECT * FROM {{degradation_onset}} q),
r AS (
  SELECT s.*, max(s.value) OVER (PARTITION BY s.vin, s.cell) AS top
  FROM {{_suspect_series}} s JOIN o ON o.vin = s.vin AND o.cell = s.cell
  WHERE s.value IS NOT NULL AND o.onset_mileage < 3000 AND s.date >= o.onset_date
),
f AS (SELECT vin, cell, mileage, value FROM r
      QUALIFY row_number() OVER (PARTITION BY vin, cell ORDER BY mileage NULLS LAST, date, value) = 1),
t AS (SELECT vin, cell, mileage, value FROM r WHERE value = top
      QUALIFY row_number() OVER (PARTITION BY vin, cell ORDER BY mileage NULLS LAST, date, value) = 1),
rt AS (
  SELECT f.vin, f.cell,
         CASE WHEN t.mileage - f.mileage = 0 THEN CASE WHEN t.value - f.value > 0 THEN CAST('inf' AS DOUBLE) END
              ELSE (t.value - f.value) / (t.mileage - f.mileage) * 100 END AS rate
  FROM f JOIN t ON t.vin = f.vin AND t.cell = f.cell
)
SELECT o.vin, o.cell, rt.rate, coalesce(rt.rate > 0.3, FALSE) AS rule5
FROM o LEFT JOIN rt ON rt.vin = o.vin AND rt.cell = o.cell
