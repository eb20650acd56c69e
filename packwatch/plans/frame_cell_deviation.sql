-- Each cell's voltage distance from the frame's median cell voltage.
SELECT vin, rowkey, list_median(cell_mv) AS median_mv,
       list_transform(cell_mv, lambda x: x - list_median(cell_mv)) AS deviation,
       list_transform(cell_mv, lambda x: CAST(sign(x - list_median(cell_mv)) AS INTEGER)) AS signs
FROM {{soc_clean_frames}} c
