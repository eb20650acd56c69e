-- Mean resistance deviation of each cell of the whole pack, beside its largest SOC deviation.
WITH r AS (SELECT * FROM {{resistance_daily_features}} q),
n AS (SELECT vin, subsystem, max(len(delta_r)) AS n FROM r GROUP BY ALL),
v AS (SELECT vin, subsystem, unnest(delta_r) AS r, generate_subscripts(delta_r, 1) AS i FROM r),
c AS (
  SELECT v.vin, i + coalesce((SELECT sum(n.n) FROM n WHERE n.vin = v.vin AND n.subsystem < v.subsystem), 0) AS cell, r FROM v
),
d AS (SELECT vin, cell, count(*) AS days, avg(r) AS delta_r FROM c WHERE r IS NOT NULL GROUP BY ALL),
s AS (
  SELECT vin, i AS cell, max(v) AS soc_drift
  FROM (SELECT vin, unnest(delta_soc) AS v, generate_subscripts(delta_soc, 1) AS i FROM soc_history) h GROUP BY ALL
)
SELECT vin, cell, days, delta_r, rank() OVER (PARTITION BY vin ORDER BY round(delta_r, 6) DESC) AS resistance_rank,
       soc_drift, soc_drift > 5 AS drifting
FROM d LEFT JOIN s USING (vin, cell)
