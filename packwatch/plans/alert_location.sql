-- Previous day's province and city for each pack alert.
SELECT a.vin, a.day, a.fault, l.province || l.city AS warn_location
FROM {{pack_voltage_alerts}} a
LEFT JOIN vehicle_locations l
  ON l.vin = a.vin AND l.pt = strftime(a.day - INTERVAL 1 DAY, '%Y%m%d')
