-- Screened history rows with model, pack and car type of the newest snapshot.
SELECT c.vin, c.date, c.maxDiff,
       CASE WHEN s.vin IS NOT NULL THEN s.car_type ELSE c.car_type END AS car_type,
       s.declare_type, s.pkg_type, s.battery_pack_code
FROM {{soc_candidate_screen}} c LEFT JOIN {{latest_vehicle_snapshot}} s ON s.vin = c.vin
