-- One survivor (smallest rowkey) per stale group of rest frames, per pt.
SELECT vin, pt, min(rowkey) AS rowkey, count(*) AS frames
FROM {{day_frames}} d
WHERE charging_status = 3 AND pack_v <> 0 AND current_a BETWEEN -2 AND 2
GROUP BY pt, vin, insulation, current_a, cell_mv, motor_v, mileage_km
