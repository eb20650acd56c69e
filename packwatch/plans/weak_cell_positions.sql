-- Vehicles that ever drifted above 5 SOC points, per pack type and cell position.
WITH c AS (
  SELECT vin, unnest(delta_soc) AS value, generate_subscripts(delta_soc, 1) AS cell FROM soc_history
)
SELECT pkg_type, cell::INT AS cell, count(DISTINCT vin) AS vehicles,
       count(DISTINCT vin) FILTER (value > 5) AS drifting,
       count(DISTINCT vin) FILTER (value > 5) / count(DISTINCT vin) AS drifting_share, max(value) AS worst
FROM c LEFT JOIN {{latest_vehicle_snapshot}} v USING (vin)
WHERE value IS NOT NULL
GROUP BY ALL
