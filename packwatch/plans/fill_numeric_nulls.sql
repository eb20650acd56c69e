-- Frames with 0 for missing numbers; arrays keep their NULL elements.
SELECT vin, rowkey, ts, day,
       CASE WHEN isnan(insulation) THEN 0 ELSE coalesce(insulation, 0) END AS insulation,
       CASE WHEN isnan(current_a) THEN 0 ELSE coalesce(current_a, 0) END AS current_a,
       CASE WHEN isnan(pack_v) THEN 0 ELSE coalesce(pack_v, 0) END AS pack_v, cell_mv, probe_raw,
       coalesce(n_cells, 0) AS n_cells, coalesce(n_probes, 0) AS n_probes,
       CASE WHEN isnan(max_v) THEN 0 ELSE coalesce(max_v, 0) END AS max_v,
       CASE WHEN isnan(min_v) THEN 0 ELSE coalesce(min_v, 0) END AS min_v,
       CASE WHEN isnan(mileage_km) THEN 0 ELSE coalesce(mileage_km, 0) END AS mileage_km,
       coalesce(charging_status, 0) AS charging_status,
       CASE WHEN isnan(motor_v) THEN 0 ELSE coalesce(motor_v, 0) END AS motor_v,
       coalesce(soc, 0) AS soc, car_type, pkg_type, model, pt
FROM {{day_frames}} f
