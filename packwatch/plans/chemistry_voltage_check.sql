-- Every cell inside the chemistry's safe window (NCM 2500..4400, LFP 1500..3700 mV).
SELECT f.vin, f.rowkey, r.chemistry,
       CASE WHEN r.chemistry NOT IN ('NCM', 'LFP') OR r.chemistry IS NULL THEN NULL
            WHEN len(f.cell_mv) = 0 OR list_count(f.cell_mv) < len(f.cell_mv) THEN NULL
            WHEN r.chemistry = 'NCM' THEN list_min(f.cell_mv) >= 2500 AND list_max(f.cell_mv) <= 4400
            ELSE list_min(f.cell_mv) >= 1500 AND list_max(f.cell_mv) <= 3700 END AS in_range
FROM {{_distinct_frames}} f LEFT JOIN {{_rules}} r ON r.model = f.model
