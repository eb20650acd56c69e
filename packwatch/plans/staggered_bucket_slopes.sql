-- Slope, range and dates of each 30-day bucket on two grids offset by 15 days.
SELECT vin, cell, grid, id, CASE WHEN count(*) >= 2 THEN round(regr_slope(value, x_c), 9) END AS slope,
       min(value) AS min_value, max(value) AS max_value,
       min(date) AS start_date, max(date) AS end_date, count(*) AS points
FROM {{_bucket_rows}} b GROUP BY vin, cell, grid, id
