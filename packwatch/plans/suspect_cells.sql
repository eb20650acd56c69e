-- Cells above 5 SOC points in the 43-day slice, or a pack-wide or healthy marker.
WITH s AS (SELECT * FROM {{soc_cell_series}} x WHERE date >= DATE '2026-02-17'),
pc AS (SELECT vin, cell, max(value) > 5 AS hot FROM s GROUP BY vin, cell),
pv AS (SELECT vin, count(*) FILTER (WHERE hot) AS n FROM pc GROUP BY vin)
SELECT pc.vin, pc.cell, 'cell' AS kind, CAST(NULL AS INTEGER) AS level
FROM pc JOIN pv USING (vin) WHERE pc.hot AND pv.n BETWEEN 1 AND 4
UNION ALL SELECT vin, CAST(NULL AS INTEGER), 'pack', -1 FROM pv WHERE n >= 5
UNION ALL SELECT vin, CAST(NULL AS INTEGER), 'healthy', -1 FROM pv WHERE n = 0
