-- A JSON-lines round trip returns the SOC feature table unchanged.
SELECT vin, date, startMileage, endMileage, num, delta_soc, car_type, pt FROM soc_history
