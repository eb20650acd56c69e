-- One row per suspect cell and date: the largest non-NULL value and its mileage.
SELECT vin, cell, date, max({'v': value, 'm': mileage}).v AS value, max({'v': value, 'm': mileage}).m AS mileage
FROM {{_suspect_series}} x WHERE value IS NOT NULL GROUP BY vin, cell, date
