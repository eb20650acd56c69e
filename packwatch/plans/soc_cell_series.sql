-- Long per-cell daily series of screened vehicles.
SELECT c.vin, c.car_type, CAST(c.date AS DATE) AS date, CAST(u.i AS INTEGER) AS cell,
       c.endMileage AS mileage, u.v AS value
FROM {{soc_candidate_screen}} c
CROSS JOIN LATERAL (SELECT unnest(c.delta_soc) AS v, generate_subscripts(c.delta_soc, 1) AS i) u
