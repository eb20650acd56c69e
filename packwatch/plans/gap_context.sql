-- Gap since the previous row and local means and slope around it, per suspect-cell row.
SELECT vin, cell, date, x, value, gap_days, mean_before, mean_after, slope_before, n_before
FROM {{_context}} c
