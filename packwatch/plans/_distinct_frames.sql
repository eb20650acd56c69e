-- Day frames with exact re-deliveries (same rowkey) reduced to one.
SELECT * FROM {{day_frames}} d
QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY rowkey) = 1
