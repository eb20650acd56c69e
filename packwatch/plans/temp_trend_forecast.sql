-- Forecast of the day the worst probe deviation reaches 30, or a sustained-high flag.
WITH c AS (SELECT * FROM {{temp_candidate_screen}} q),
v AS (SELECT DISTINCT vin FROM {{complete_probe_series}} q),
d AS (SELECT c.vin, CAST(c.date AS DATE) AS date, max(c.maxDiff) AS m FROM c SEMI JOIN v USING (vin) GROUP BY 1, 2),
x AS (
  SELECT *, date_diff('day', min(date) OVER (PARTITION BY vin), date) AS x,
         avg(m) OVER (PARTITION BY vin ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS s
  FROM d
),
f AS (
  SELECT vin, CASE WHEN count(*) >= 2 THEN regr_slope(s, x) ELSE 0.0 END AS b,
         CASE WHEN count(*) >= 2 THEN regr_intercept(s, x) ELSE avg(s) END AS a,
         min(date) AS startDate, max(date) AS endDate, max(x) AS last, max(m) AS top,
         min({'d': date, 'm': m}).m AS first_m, max({'d': date, 'm': m}).m AS last_m
  FROM x GROUP BY vin
),
g AS (
  SELECT *, startDate + CAST(list_filter(range(0, last + 90), lambda k: a + b * k >= 30)[1] AS INTEGER) AS date30
  FROM f
),
k AS (
  SELECT g.*, w.probe,
         (date30 IS NOT NULL OR (top >= 10 AND round_even(first_m, 0) <= round_even(last_m, 0))) AS keep
  FROM g LEFT JOIN {{worst_probe_daily}} w ON w.vin = g.vin AND w.date = g.endDate
)
SELECT vin, startDate, endDate,
       CASE WHEN keep THEN first_m ELSE 0.0 END AS startTemp,
       CASE WHEN keep THEN last_m ELSE 0.0 END AS endTemp,
       date30,
       CAST(CASE WHEN keep THEN probe ELSE 0 END AS INTEGER) AS cell
FROM k
