-- Pack SOC inside some SOC band and every cell inside some voltage band of the model.
SELECT f.vin, f.rowkey,
       CASE WHEN r.soc_bands IS NULL THEN TRUE
            WHEN f.soc IS NULL THEN NULL
            ELSE len(list_filter(r.soc_bands, lambda b:
                   (f.soc > b.lo OR (b.lo_closed AND f.soc = b.lo)) AND
                   (f.soc < b.hi OR (b.hi_closed AND f.soc = b.hi)))) > 0 END AS soc_ok,
       CASE WHEN r.voltage_bands IS NULL THEN TRUE
            WHEN list_count(f.cell_mv) < len(f.cell_mv) THEN NULL
            ELSE len(list_filter(f.cell_mv, lambda v: len(list_filter(r.voltage_bands, lambda b:
                   (v > b.lo OR (b.lo_closed AND v = b.lo)) AND
                   (v < b.hi OR (b.hi_closed AND v = b.hi)))) > 0)) = len(f.cell_mv) END AS cells_ok
FROM {{_distinct_frames}} f LEFT JOIN {{_rules}} r ON r.model = f.model
