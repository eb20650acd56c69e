-- First day within 90 days on which the fitted trend of the 43-day slice reaches 30.
WITH s AS (
  SELECT *, date_diff('day', min(date) OVER (PARTITION BY vin, cell), date) AS x2
  FROM {{smoothed_cell_series}} q WHERE date >= DATE '2026-02-17'
),
f AS (
  SELECT vin, cell, CASE WHEN count(*) >= 2 THEN regr_slope(smooth, x2) ELSE 0.0 END AS slope,
         CASE WHEN count(*) >= 2 THEN regr_intercept(smooth, x2) ELSE avg(smooth) END AS intercept,
         min(date) AS d0, max(x2) AS last
  FROM s GROUP BY vin, cell
)
SELECT vin, cell, slope, intercept,
       d0 + CAST(list_filter(range(last, last + 90), lambda k: intercept + slope * k >= 30)[1] AS INTEGER) AS date30_forecast
FROM f
