-- Daily per-cell mean absolute distance of cell SOC from the frame median SOC.
WITH e AS (SELECT * FROM {{cell_soc_estimates}} x),
frames AS (
  SELECT e.rowkey, median(e.soc) AS med
  FROM e GROUP BY e.rowkey
  HAVING count(e.soc) = count(*) AND median(e.soc) <= 100
),
f AS (
  SELECT s.vin, s.pt, s.rowkey, s.car_type, s.mileage_km
  FROM {{_segment_frames}} s
),
per_cell AS (
  SELECT f.vin, f.pt, f.car_type, e.cell, avg(abs(e.soc - fr.med)) AS d
  FROM e JOIN frames fr ON fr.rowkey = e.rowkey JOIN f ON f.rowkey = e.rowkey
  GROUP BY f.vin, f.pt, f.car_type, e.cell
),
meta AS (
  SELECT f.vin, f.pt, f.car_type,
         min({'r': f.rowkey, 'm': f.mileage_km}).m AS startMileage,
         max({'r': f.rowkey, 'm': f.mileage_km}).m AS endMileage,
         count(*) AS num
  FROM f JOIN frames fr ON fr.rowkey = f.rowkey
  GROUP BY f.vin, f.pt, f.car_type
)
SELECT m.vin, strftime(strptime(m.pt, '%Y%m%d'), '%Y-%m-%d') AS date,
       m.startMileage, m.endMileage, m.num,
       (SELECT list(p.d ORDER BY p.cell) FROM per_cell p
         WHERE p.vin = m.vin AND p.pt = m.pt AND p.car_type IS NOT DISTINCT FROM m.car_type) AS delta_soc,
       m.car_type
FROM meta m
