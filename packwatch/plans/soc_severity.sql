-- Severity level per suspect cell.
WITH c AS (SELECT vin, cell FROM {{suspect_cells}} q WHERE kind = 'cell'),
j AS (
  SELECT c.vin, c.cell, coalesce(d.dropped, FALSE) AS dropped, s.max7, x.date30, f.date30_forecast
  FROM c
  LEFT JOIN {{recovery_drop}} d ON d.vin = c.vin AND d.cell = c.cell
  LEFT JOIN {{cell_history_summary}} s ON s.vin = c.vin AND s.cell = c.cell
  LEFT JOIN {{first_crossing}} x ON x.vin = c.vin AND x.cell = c.cell
  LEFT JOIN {{soc_forecast_crossing}} f ON f.vin = c.vin AND f.cell = c.cell
),
l AS (
  SELECT *, CASE WHEN dropped THEN 4 WHEN max7 >= 30 THEN 3
                 WHEN max7 >= 10 THEN CASE WHEN date30_forecast IS NOT NULL THEN 2 ELSE 1 END
                 WHEN max7 >= 5 THEN 0 ELSE -1 END AS level
  FROM j
)
SELECT vin, cell, CAST(level AS INTEGER) AS level, CASE WHEN level = -1 THEN 0.0 ELSE max7 END AS max7,
       CASE level WHEN 3 THEN date30 WHEN 2 THEN date30_forecast END AS date30
FROM l
