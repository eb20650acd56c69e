-- Stale-group survivors of the day's frames with valid shape and extremes (all columns).
SELECT d.*
FROM {{day_frames}} d
JOIN {{stale_frame_dedup}} s ON d.rowkey = s.rowkey AND d.pt = s.pt
WHERE n_cells >= 95 AND n_probes >= 8
  AND len(probe_raw) = n_probes AND len(cell_mv) = n_cells
  AND list_count(cell_mv) = len(cell_mv)
  AND len(probe_raw) >= 3 AND len(list_distinct(probe_raw[2:])) > 1
  AND len(list_filter(probe_raw, lambda x: x BETWEEN 1 AND 125)) = len(probe_raw)
  AND max_v <= 4.95 AND min_v >= 0.5
QUALIFY row_number() OVER (PARTITION BY d.rowkey ORDER BY d.rowkey) = 1
