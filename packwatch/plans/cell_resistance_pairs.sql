-- Per-cell internal resistance per current-step pair on active days, median inside the model band.
WITH p AS (
  SELECT *, max(segment) OVER (PARTITION BY vin, day, subsystem) AS top FROM {{current_step_pairs}} q
),
r AS (
  SELECT *, CASE WHEN len(cell_mv) > 118 OR d_current = 0 OR len(cell_mv) <> len(next_mv)
                 THEN list_transform(cell_mv, lambda x: 0.0)
                 ELSE list_transform(range(1, len(cell_mv) + 1), lambda i: abs(next_mv[i] - cell_mv[i]) / d_current) END AS r
  FROM p WHERE top >= 100 AND brk = 0
),
k AS (
  SELECT r.*, list_median(r.r) AS median, b.resistance_bands
  FROM r
  JOIN {{latest_vehicle_snapshot}} s ON s.vin = r.vin
  JOIN {{_rules}} b ON b.model = s.declare_type
  WHERE r.r[1] IS NOT NULL AND len(list_filter(r.r, lambda x: x = 0)) = 0
)
SELECT rowkey, vin, day, subsystem, mileage_km, r, median FROM k
WHERE len(list_filter(resistance_bands, lambda b:
        (median > b.lo OR (b.lo_closed AND median = b.lo)) AND (median < b.hi OR (b.hi_closed AND median = b.hi)))) > 0
