-- Cell SOC by linear interpolation on the model's OCV curve, clamped at both ends.
WITH cells AS (
  SELECT f.vin, f.day, f.rowkey, CAST(c.i AS INTEGER) AS cell, c.mv, k.ocv, k.socs,
         len(list_filter(k.ocv, lambda x: x <= c.mv / 1000.0)) AS j, len(k.ocv) AS n
  FROM {{_segment_frames}} f
  CROSS JOIN LATERAL (SELECT unnest(f.cell_mv) AS mv, generate_subscripts(f.cell_mv, 1) AS i) c
  LEFT JOIN {{_model_curves}} k ON k.model = f.model
)
SELECT vin, day, rowkey, cell, mv,
       CASE WHEN ocv IS NULL THEN NULL
            WHEN j = 0 THEN socs[1]
            WHEN j >= n THEN socs[n]
            ELSE socs[j] + (mv / 1000.0 - ocv[j]) * (socs[j + 1] - socs[j]) / (ocv[j + 1] - ocv[j])
       END AS soc
FROM cells
