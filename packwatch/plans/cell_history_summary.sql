-- Span, first/last values, maxima and end mileage of each suspect cell's series.
WITH s AS (SELECT * FROM {{_suspect_series}} x WHERE value IS NOT NULL),
a AS (
  SELECT vin, cell,
         min(date) FILTER (WHERE date >= DATE '2026-02-17') AS startDate,
         max(date) FILTER (WHERE date >= DATE '2026-02-17') AS endDate,
         min(date) AS d0, max(date) AS d1,
         max(value) FILTER (WHERE date >= DATE '2026-02-17') AS maxSOC,
         max(value) FILTER (WHERE date >= DATE '2026-03-24') AS max7
  FROM s GROUP BY vin, cell
)
SELECT a.vin, a.cell, a.startDate, a.endDate,
       (SELECT max(mileage) FROM s WHERE s.vin = a.vin AND s.cell = a.cell AND s.date = a.endDate) AS endMileage,
       (SELECT max(value) FROM s WHERE s.vin = a.vin AND s.cell = a.cell AND s.date = a.d0) AS startSOC,
       (SELECT max(value) FROM s WHERE s.vin = a.vin AND s.cell = a.cell AND s.date = a.d1) AS endSOC,
       a.maxSOC, a.max7
FROM a
