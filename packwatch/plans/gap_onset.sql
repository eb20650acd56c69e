-- Onset dated before the first reporting gap across which the deviation jumped.
SELECT vin, cell, prev_date AS onset_date, prev_mileage AS onset_mileage
FROM {{_context}} c
WHERE gap_days > 15
  AND ((n_before = 1 AND mean_before < 3 AND mean_after > 5)
    OR (n_before >= 2 AND slope_before < 0.05 AND mean_before <= 5 AND mean_after - mean_before > 2))
QUALIFY row_number() OVER (PARTITION BY vin, cell ORDER BY date) = 1
