-- Distinct SOC history as one row per vehicle-day and cell (NULL values kept).
SELECT h.vin, CAST(h.date AS DATE) AS date, h.startMileage, CAST(u.i AS INTEGER) AS cell, u.v AS value
FROM (SELECT DISTINCT * FROM soc_history) h
CROSS JOIN LATERAL (SELECT unnest(h.delta_soc) AS v, generate_subscripts(h.delta_soc, 1) AS i) u
