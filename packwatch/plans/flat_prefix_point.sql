-- End of the longest flat prefix inside the chosen bucket.
WITH e AS (
  SELECT b.*, row_number() OVER w AS k,
         round(regr_slope(b.value, b.x_c) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 9) AS sl,
         max(b.mileage) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mm
  FROM {{_bucket_rows}} b
  JOIN {{onset_bucket_choice}} ch ON b.vin = ch.vin AND b.cell = ch.cell AND b.grid = ch.grid AND b.id = ch.id
  WINDOW w AS (PARTITION BY b.vin, b.cell ORDER BY b.date)
),
a AS (SELECT vin, cell, max(k) FILTER (WHERE k >= 2 AND abs(sl) <= 0.03) AS kf FROM e GROUP BY vin, cell)
SELECT a.vin, a.cell,
       CASE WHEN a.kf IS NOT NULL THEN f.date ELSE e1.date END AS onset_date,
       CASE WHEN a.kf IS NOT NULL THEN f.mm ELSE e1.mileage END AS onset_mileage
FROM a
JOIN e e1 ON e1.vin = a.vin AND e1.cell = a.cell AND e1.k = 1
LEFT JOIN e f ON f.vin = a.vin AND f.cell = a.cell AND f.k = a.kf
