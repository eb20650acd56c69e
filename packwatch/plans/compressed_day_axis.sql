-- Day axis where every gap over 15 days counts as one day.
SELECT vin, cell, date, x_c FROM {{_context}} c
