-- Knot arrays per trimmed model code.
SELECT trim(m.declare_type) AS model,
       list(o.ocv_v ORDER BY o.knot) AS ocv, list(o.soc_pct ORDER BY o.knot) AS socs
FROM model_curves m JOIN ocv_curves o ON o.curve_id = m.curve_id
GROUP BY trim(m.declare_type)
