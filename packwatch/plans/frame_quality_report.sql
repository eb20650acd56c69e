-- Per day, how many stored frames fail each data-quality check.
WITH f AS (
  SELECT *, CASE WHEN regexp_full_match(sending_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(sending_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM vehicle_frames
)
SELECT pt, count(*) AS frames,
  count(*) FILTER (WHERE ts IS NULL OR strftime(ts, '%Y%m%d') <> pt) AS bad_time,
  count(*) FILTER (WHERE coalesce(vehicle_total_voltage = 0, TRUE)) AS dead_pack,
  count(*) FILTER (WHERE NOT coalesce(len(vol_units) = batt_total_cells AND list_count(vol_units) = len(vol_units), FALSE)) AS cell_shape,
  count(*) FILTER (WHERE NOT coalesce(len(temp_units) = total_pb_probes, FALSE)) AS probe_shape,
  count(*) FILTER (WHERE coalesce(list_min(vol_units) = list_max(vol_units), FALSE)) AS cells_equal,
  count(*) FILTER (WHERE coalesce(len(list_filter(temp_units, lambda x: x < 1 OR x > 125)) > 0, FALSE)) AS probe_range,
  count(*) FILTER (WHERE NOT coalesce(len(temp_units) >= 3 AND len(list_distinct(temp_units[2:])) > 1, FALSE)) AS probes_equal,
  count(*) FILTER (WHERE NOT coalesce(extreme_max_vofcells <= 4.95 AND extreme_min_vofcells >= 0.5, FALSE)) AS extreme_range,
  count(*) - count(DISTINCT rowkey) AS repeats
FROM f GROUP BY pt
