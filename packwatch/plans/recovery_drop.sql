-- A fall of 4 points or more against one or two rows earlier in the 43-day slice.
WITH s AS (SELECT * FROM {{_suspect_series}} x WHERE value IS NOT NULL AND date >= DATE '2026-02-17'),
d AS (
  SELECT *, coalesce(value <= lag(value, 1) OVER w - 4 OR value <= lag(value, 2) OVER w - 4, FALSE) AS dr
  FROM s WINDOW w AS (PARTITION BY vin, cell ORDER BY date, value)
)
SELECT vin, cell, bool_or(dr) AS dropped, min(date) FILTER (WHERE dr) AS drop_date FROM d GROUP BY vin, cell
