-- Whole-history series rows of suspect cells.
SELECT x.* FROM {{soc_cell_series}} x
SEMI JOIN (SELECT vin, cell FROM {{suspect_cells}} y WHERE kind = 'cell') c
  ON c.vin = x.vin AND c.cell = x.cell
