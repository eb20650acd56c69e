-- Graded temperature alerts for vehicles in the newest fleet snapshot.
WITH t AS (
  SELECT t.*, round(t.endTemp, 2) AS et, s.car_type, s.declare_type, s.pkg_type
  FROM {{temp_trend_forecast}} t JOIN {{latest_vehicle_snapshot}} s ON s.vin = t.vin
  WHERE t.cell <> 0 AND t.endTemp > 10
),
l AS (
  SELECT *, CASE WHEN et >= 29 THEN 3
                 WHEN date30 IS NOT NULL AND date30 > DATE '2026-04-01' THEN 2 ELSE 1 END AS warn_level
  FROM t
)
SELECT vin, et AS endTemp, date30, 'U' || CAST(cell AS VARCHAR) AS abnormal_units, warn_level,
       48 AS warn_kind, car_type, declare_type, pkg_type,
       CASE warn_level
         WHEN 3 THEN 'Probe temperature imbalance is severe: replace the battery module now.'
         WHEN 2 THEN 'Probe temperature imbalance is rising: replace the battery module before the forecast date.'
         ELSE 'Probe temperature imbalance is high: replace the battery module soon.' END AS suggestion
FROM l
