-- Cell furthest from its pack in SOC per vehicle-day.
SELECT vin, date, car_type,
       CASE WHEN list_max(delta_soc) IS NOT NULL
            THEN CAST(list_position(delta_soc, list_max(delta_soc)) AS INTEGER) END AS cell,
       list_max(delta_soc) AS delta, num
FROM {{soc_daily_features}} d
