-- Stored JSON messages decoded into typed frames, one row per voltage subsystem.
WITH p AS (
  SELECT rowkey, json_transform(json, '{"Vin":"VARCHAR","sendingTime":"VARCHAR","bir":"DOUBLE",
    "total_current":"DOUBLE","total_voltage":"DOUBLE","max_vofcells":"DOUBLE","min_vofcells":"DOUBLE",
    "pbpv_data":[{"units":["DOUBLE"],"cells":"INTEGER"}],
    "pbpt_data":[{"units":["DOUBLE"],"totalPBProbes":"INTEGER"}],
    "mileage":"DOUBLE","charging_status":"INTEGER",
    "driveMotorData":{"dataList":[{"drivingMotorVoltage":"DOUBLE"}]},
    "totalPBProbes":"INTEGER","SOC":"INTEGER"}') AS m
  FROM raw_frames WHERE json_valid(json) AND json_type(json) = 'OBJECT'
),
s AS (SELECT rowkey, m, unnest(m.pbpv_data) AS sub, generate_subscripts(m.pbpv_data, 1) AS i FROM p),
t AS (
  SELECT *, CASE WHEN len(m.pbpt_data) = 1 THEN m.pbpt_data[1] ELSE m.pbpt_data[i] END AS pr,
         CASE WHEN regexp_full_match(m.sendingTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(m.sendingTime, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM s
)
SELECT rowkey, m.Vin AS vin, ts, CAST(ts AS DATE) AS day, CAST(i AS INTEGER) AS subsystem,
       sub.cells AS n_cells, sub.units AS cell_mv, coalesce(pr.totalPBProbes, m.totalPBProbes) AS n_probes,
       pr.units AS probe_raw, m.total_current / 10 - 1000 AS current_a, m.total_voltage / 10 AS pack_v,
       m.mileage / 10 AS mileage_km, m.max_vofcells AS max_mv, m.min_vofcells AS min_mv,
       m.bir AS insulation, m.driveMotorData.dataList[1].drivingMotorVoltage AS motor_v,
       m.charging_status AS charging_status, m.SOC AS soc
FROM t
