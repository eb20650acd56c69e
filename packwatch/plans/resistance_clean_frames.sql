-- Decoded frames fit for resistance estimation, of vehicles with a known pack.
WITH d AS (
  SELECT * FROM {{raw_frames_decode}} x
  WHERE pack_v <> 0 AND len(cell_mv) = n_cells AND len(probe_raw) = n_probes
    AND list_count(cell_mv) = len(cell_mv) AND list_min(cell_mv) <> list_max(cell_mv)
    AND len(probe_raw) >= 3 AND len(list_distinct(probe_raw[2:])) > 1
    AND len(list_filter(probe_raw, lambda x: x BETWEEN 1 AND 125)) = len(probe_raw)
  QUALIFY row_number() OVER (PARTITION BY vin, subsystem, insulation, current_a, cell_mv, motor_v ORDER BY rowkey) = 1
)
SELECT d.rowkey, d.vin, d.ts, d.day, d.subsystem, d.cell_mv, d.current_a, d.mileage_km, s.pkg_type
FROM d JOIN {{latest_vehicle_snapshot}} s ON s.vin = d.vin WHERE s.pkg_type IS NOT NULL
