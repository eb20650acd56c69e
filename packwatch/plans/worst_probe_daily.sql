-- Probe with the largest absolute deviation per screened vehicle-day.
SELECT vin, date, probe, value FROM {{complete_probe_series}} q
QUALIFY row_number() OVER (PARTITION BY vin, date ORDER BY abs(value) DESC, probe, value DESC) = 1
