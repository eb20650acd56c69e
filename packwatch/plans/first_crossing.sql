-- First observed day a suspect cell reached 30 points.
SELECT vin, cell, min(date) FILTER (WHERE value >= 30) AS date30 FROM {{_suspect_series}} x GROUP BY vin, cell
