-- Onset type, date and mileage per suspect cell; first matching type wins.
WITH c AS (SELECT * FROM {{_context}} q),
base AS (SELECT vin, cell, min(value) >= 5 AS all_high, min(date) AS d0, max(x_c) AS mx FROM c GROUP BY vin, cell),
fr AS (SELECT c.vin, c.cell, c.date, c.mileage FROM c JOIN base b ON b.vin = c.vin AND b.cell = c.cell AND c.date = b.d0),
g AS (SELECT * FROM {{gap_onset}} q),
ch AS (SELECT * FROM {{onset_bucket_choice}} q),
fl AS (SELECT * FROM {{flat_prefix_point}} q),
t AS (
  SELECT b.vin, b.cell,
         CASE WHEN b.all_high THEN 'already_degraded'
              WHEN g.vin IS NOT NULL THEN 'during_gap'
              WHEN b.mx < 15 THEN 'single_window'
              WHEN ch.vin IS NULL THEN 'not_found'
              ELSE 'slope_change' END AS type,
         fr.date AS d_first, fr.mileage AS m_first, g.onset_date AS gd, g.onset_mileage AS gm,
         fl.onset_date AS fd, fl.onset_mileage AS fm
  FROM base b JOIN fr ON fr.vin = b.vin AND fr.cell = b.cell
  LEFT JOIN g ON g.vin = b.vin AND g.cell = b.cell
  LEFT JOIN ch ON ch.vin = b.vin AND ch.cell = b.cell
  LEFT JOIN fl ON fl.vin = b.vin AND fl.cell = b.cell
)
SELECT vin, cell, type,
       CASE type WHEN 'during_gap' THEN gd WHEN 'slope_change' THEN fd ELSE d_first END AS onset_date,
       CASE type WHEN 'during_gap' THEN gm WHEN 'slope_change' THEN fm ELSE m_first END AS onset_mileage
FROM t
