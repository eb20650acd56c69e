-- Daily per-probe signed mean distance from the frame's probe median.
WITH base AS (
  SELECT d.*
  FROM (
    SELECT *
    FROM {{day_frames}} f
    WHERE charging_status = 3 AND pack_v <> 0 AND current_a BETWEEN -2 AND 2 AND min_v >= 2.5 AND max_v <= 4.4
    QUALIFY row_number() OVER (
      PARTITION BY pt, vin, insulation, current_a, cell_mv, motor_v, mileage_km ORDER BY rowkey) = 1
  ) d
  WHERE true
    AND n_cells >= 95 AND n_probes >= 8
    AND len(probe_raw) = n_probes AND len(cell_mv) = n_cells
    AND list_count(cell_mv) = len(cell_mv)
    AND list_min(cell_mv) <> list_max(cell_mv)
    AND len(list_filter(cell_mv, lambda x: x BETWEEN 2500 AND 4400)) = len(cell_mv)
    AND len(probe_raw) >= 3 AND len(list_distinct(probe_raw[2:])) > 1
    AND len(list_filter(probe_raw, lambda x: x BETWEEN 1 AND 125)) = len(probe_raw)
  QUALIFY row_number() OVER (PARTITION BY d.rowkey ORDER BY d.rowkey) = 1
),
probes AS (
  SELECT b.vin, b.pt, b.rowkey, p.i AS probe, p.v - list_median(b.probe_raw) AS d
  FROM base b
  CROSS JOIN LATERAL (SELECT unnest(b.probe_raw) AS v, generate_subscripts(b.probe_raw, 1) AS i) p
),
per_probe AS (
  SELECT vin, pt, probe, avg(d) AS d FROM probes GROUP BY vin, pt, probe
)
SELECT b.vin, strftime(strptime(b.pt, '%Y%m%d'), '%Y-%m-%d') AS date,
       min({'r': b.rowkey, 'm': b.mileage_km}).m AS startMileage,
       max({'r': b.rowkey, 'm': b.mileage_km}).m AS endMileage,
       count(*) AS num,
       (SELECT list(p.d ORDER BY p.probe) FROM per_probe p WHERE p.vin = b.vin AND p.pt = b.pt) AS delta_temp
FROM base b
GROUP BY b.vin, b.pt
