-- Vehicle-days where most frames show every cell under- or over-voltage.
WITH f AS (
  SELECT *, list_filter(fl, lambda x, i: list_position(fl, x) = i) AS flags
  FROM (SELECT *, list_transform(cell_mv, lambda x: CASE WHEN x <= 2500 THEN 1 WHEN x >= 4500 THEN 2 ELSE 0 END) AS fl
        FROM {{soc_clean_frames}} c) z
),
d AS (
  SELECT vin, day, count(*) AS total, max({'r': rowkey, 'm': mileage_km}).m AS mileage_km,
         count(*) FILTER (WHERE flags = [1]) AS n1, count(*) FILTER (WHERE flags = [2]) AS n2
  FROM f GROUP BY vin, day
),
r AS (
  SELECT vin, day, 'under_voltage' AS fault, n1 AS frames, n1 / total AS share, mileage_km FROM d
  UNION ALL
  SELECT vin, day, 'over_voltage', n2, n2 / total, mileage_km FROM d
)
SELECT vin, day, fault, frames, share, mileage_km, 3 AS warn_level, 18 AS warn_kind, 'PACK' AS abnormal_units
FROM r WHERE frames >= 10 AND share >= 0.5
