-- Rules on the recent maximum and the onset mileage.
SELECT s.vin, s.cell, coalesce(s.max7 > 20, FALSE) AS rule1,
       coalesce(s.max7 > 15 AND o.onset_mileage < 3000, FALSE) AS rule2
FROM {{cell_history_summary}} s JOIN {{degradation_onset}} o ON o.vin = s.vin AND o.cell = s.cell
