-- Stored messages of the fleet's vehicles with row keys in [start, stop) per vehicle.
WITH r AS (
  SELECT reverse(upper(vin)) || upper(to_base(1735689600, 36)) AS lo,
         reverse(upper(vin)) || upper(to_base(1751328000, 36)) AS hi
  FROM (SELECT DISTINCT vin FROM vehicle_info WHERE vin IS NOT NULL) v
)
SELECT rowkey, json FROM raw_frames f
WHERE EXISTS (SELECT 1 FROM r WHERE f.rowkey >= r.lo AND f.rowkey < r.hi)
