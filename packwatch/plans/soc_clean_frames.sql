-- Rest frames of allowed shape and range feeding the SOC and pack-voltage jobs.
SELECT vin, rowkey, ts, day, current_a, cell_mv, n_cells, mileage_km, soc, car_type, model, pt
FROM {{_clean_rest_frames}} c
