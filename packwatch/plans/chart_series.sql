-- Long chart table of daily per-cell SOC deviation with highlighted cells marked.
SELECT p.vin, p.date, p.startMileage, p.cell, p.value, h.vin IS NOT NULL AS highlighted
FROM {{_cell_points}} p LEFT JOIN {{highlight_cells}} h ON h.vin = p.vin AND h.cell = p.cell
ORDER BY p.vin, p.date, p.startMileage, p.cell
