-- Daily exact median of each cell's resistance minus the pair median.
WITH c AS (SELECT * FROM {{cell_resistance_pairs}} q),
d AS (
  SELECT c.vin, c.day, c.subsystem, u.i AS cell, u.v - c.median AS d
  FROM c CROSS JOIN LATERAL (SELECT unnest(c.r) AS v, generate_subscripts(c.r, 1) AS i) u
),
m AS (SELECT vin, day, subsystem, cell, median(d) AS d FROM d GROUP BY ALL)
SELECT c.vin, strftime(c.day, '%Y-%m-%d') AS date, c.subsystem,
       min({'r': c.rowkey, 'm': c.mileage_km}).m AS startMileage,
       max({'r': c.rowkey, 'm': c.mileage_km}).m AS endMileage, count(*) AS num,
       (SELECT list(m.d ORDER BY m.cell) FROM m
         WHERE m.vin = c.vin AND m.day = c.day AND m.subsystem = c.subsystem) AS delta_r
FROM c GROUP BY c.vin, c.day, c.subsystem
