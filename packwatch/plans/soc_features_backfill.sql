-- Daily SOC features of every stored day, each with its partition day.
SELECT vin, date, startMileage, endMileage, num, delta_soc, car_type, replace(date, '-', '') AS pt
FROM {{soc_daily_features}} d
