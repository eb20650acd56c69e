-- Capacity by vehicle and month from charging sessions, beside the nominal one.
WITH m AS (
  SELECT vin, CAST(date_trunc('month', start_ts) AS DATE) AS month, count(*) AS sessions,
         sum(charged_ah) AS charged_ah, sum(soc_end - soc_start) AS soc_gain
  FROM {{charge_sessions}} s WHERE soc_start IS NOT NULL AND soc_end IS NOT NULL GROUP BY ALL
),
n AS (SELECT vin, max(capacity_ah) AS nominal_ah FROM {{pack_spec_parse}} p WHERE capacity_ah > 0 GROUP BY vin),
h AS (
  SELECT *, CASE WHEN soc_gain > 0 THEN charged_ah / soc_gain * 100 END AS capacity_ah, capacity_ah / nominal_ah * 100 AS health_pct
  FROM m LEFT JOIN n USING (vin)
)
SELECT vin, month, sessions, charged_ah, soc_gain, capacity_ah, nominal_ah, health_pct,
       (SELECT arg_min(g.health_pct, g.month) FROM h g WHERE g.vin = h.vin AND g.health_pct IS NOT NULL) - health_pct AS fade_pct
FROM h
