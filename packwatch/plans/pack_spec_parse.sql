-- Capacity and series cell count read out of the newest snapshot's pack codes.
WITH s AS (
  SELECT vin, pkg_type, regexp_extract(pkg_type, '_(\d+)Ah', 1) AS cap,
         regexp_extract(string_split(pkg_type, 'P')[-1], '^([^Ss]*)', 1) AS cut
  FROM {{latest_vehicle_snapshot}} v
)
SELECT vin, pkg_type, CASE WHEN cap <> '' THEN CAST(cap AS DOUBLE) END AS capacity_ah,
       CASE WHEN pkg_type IS NULL OR NOT contains(pkg_type, 'P') THEN NULL
            WHEN cut = '' THEN 0 ELSE TRY_CAST(cut AS INTEGER) END AS series_cells
FROM s
