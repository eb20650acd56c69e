-- The candidate screen applied anew for every day up to 2026-04-01.
WITH h AS (
  SELECT vin, list_max(delta_soc) AS top, strptime(pt, '%Y%m%d')::DATE AS day
  FROM (SELECT DISTINCT * FROM soc_history) d
),
days AS (
  SELECT unnest(generate_series((SELECT min(day) FROM h), DATE '2026-04-01', INTERVAL 1 DAY))::DATE AS as_of
),
p AS (
  SELECT as_of, vin, count(*) AS recent_rows, max(top) AS worst
  FROM days JOIN h ON day >= as_of - 43 AND day < as_of AND top >= 5
  GROUP BY as_of, vin HAVING count(*) >= 3 OR max(top) >= 10
)
SELECT p.*, NOT EXISTS (FROM p q WHERE q.vin = p.vin AND q.as_of = p.as_of - 1) AS is_new FROM p
