-- Centred three-row moving average of each suspect cell's daily series.
SELECT vin, cell, date, CAST(date_diff('day', min(date) OVER (PARTITION BY vin, cell), date) AS INTEGER) AS x,
       value, avg(value) OVER (PARTITION BY vin, cell ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smooth
FROM {{_points}} p
