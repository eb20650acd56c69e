-- Frames in the canonical schema, kept only when stamped inside their pt day.
SELECT vin, rowkey, ts, CAST(ts AS DATE) AS day,
       vehicle_bir AS insulation, vehicle_total_current AS current_a,
       vehicle_total_voltage AS pack_v,
       CAST(vol_units AS DOUBLE[]) AS cell_mv, CAST(temp_units AS DOUBLE[]) AS probe_raw,
       batt_total_cells AS n_cells, total_pb_probes AS n_probes,
       extreme_max_vofcells AS max_v, extreme_min_vofcells AS min_v,
       vehicle_mileage AS mileage_km, vehicle_charging_status AS charging_status,
       dr_motor_voltage AS motor_v, vehicle_soc AS soc, car_type, pkg_type,
       declare_type AS model, pt
FROM (
  SELECT *, CASE WHEN regexp_full_match(sending_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(sending_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM vehicle_frames
) f
WHERE strftime(ts, '%Y%m%d') = pt
