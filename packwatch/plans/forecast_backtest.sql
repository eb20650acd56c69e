-- The forecast of every day for the cells suspect then, beside the day on which 30 was reached.
WITH d AS (SELECT CAST(t AS DATE) AS as_of FROM range(DATE '2025-10-01', DATE '2026-04-02', INTERVAL 1 DAY) r(t)),
r AS (
  SELECT as_of, h.*, list_max(delta_soc) AS m
  FROM d JOIN (SELECT DISTINCT * FROM soc_history) h ON pt < strftime(as_of, '%Y%m%d')
),
s AS (
  SELECT as_of, vin FROM r WHERE pt >= strftime(as_of - 43, '%Y%m%d') AND m >= 5
  GROUP BY ALL HAVING count(*) >= 3 OR max(m) >= 10
),
c AS (
  SELECT as_of, vin, TRY_CAST(date AS DATE) AS date, unnest(delta_soc) AS value, generate_subscripts(delta_soc, 1) AS cell
  FROM r SEMI JOIN s USING (as_of, vin)
),
p AS (SELECT as_of, vin, cell, date, max(value) AS value FROM c WHERE value IS NOT NULL GROUP BY ALL),
hot AS (SELECT as_of, vin, cell FROM p WHERE date >= as_of - 43 GROUP BY ALL HAVING max(value) > 5),
few AS (SELECT as_of, vin FROM hot GROUP BY ALL HAVING count(*) < 5),
m AS (
  SELECT *, avg(value) OVER (PARTITION BY as_of, vin, cell ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smooth,
         max(value) OVER (PARTITION BY as_of, vin, cell) AS top
  FROM p SEMI JOIN hot USING (as_of, vin, cell) SEMI JOIN few USING (as_of, vin)
),
x AS (
  SELECT *, date_diff('day', min(date) OVER (PARTITION BY as_of, vin, cell), date) AS x FROM m
  WHERE date >= as_of - 43 AND top < 30
),
f AS (
  SELECT as_of, vin, cell, CASE WHEN count(*) >= 2 THEN regr_slope(smooth, x) ELSE 0.0 END AS b,
         CASE WHEN count(*) >= 2 THEN regr_intercept(smooth, x) ELSE avg(smooth) END AS a, min(date) AS d0, max(x) AS last
  FROM x GROUP BY ALL
),
y AS (
  SELECT vin, cell, min(date) AS reached
  FROM (SELECT vin, TRY_CAST(date AS DATE) AS date, unnest(delta_soc) AS value, generate_subscripts(delta_soc, 1) AS cell FROM soc_history) h
  WHERE value >= 30 GROUP BY ALL
),
g AS (
  SELECT as_of, vin, cell, d0 + CAST(list_filter(range(last, last + 90), lambda k: a + b * k >= 30)[1] AS INTEGER) AS date30_forecast,
         reached AS date30_actual
  FROM f LEFT JOIN y USING (vin, cell)
)
SELECT *, date_diff('day', date30_actual, date30_forecast) AS error_days FROM g
