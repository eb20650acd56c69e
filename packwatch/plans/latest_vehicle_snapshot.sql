-- Vehicle dimension rows of the newest snapshot.
SELECT * FROM vehicle_info WHERE pt = (SELECT max(pt) FROM vehicle_info)
