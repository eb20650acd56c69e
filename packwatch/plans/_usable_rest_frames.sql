-- Clean frames with narrow extremes and varying cells within 2500..4400 mV, split into segments.
SELECT *, sum(brk) OVER (PARTITION BY vin, pt ORDER BY rowkey
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
FROM (
  SELECT *, CASE WHEN date_diff('second', lag(ts) OVER (PARTITION BY vin, pt ORDER BY rowkey), ts) >= 11
                 THEN 1 ELSE 0 END AS brk
  FROM {{_clean_rest_frames}} c
  WHERE min_v >= 2.5 AND max_v <= 4.4
    AND list_min(cell_mv) <> list_max(cell_mv)
    AND len(list_filter(cell_mv, lambda x: x BETWEEN 2500 AND 4400)) = len(cell_mv)
) u
