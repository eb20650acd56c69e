-- Least-squares trend of each cell's daily deviation on days since 2025-12-02.
WITH p AS (SELECT *, date_diff('day', DATE '2025-12-02', date) AS x FROM {{_cell_points}} q WHERE value IS NOT NULL)
SELECT vin, cell, count(*) AS points,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(value, x) ELSE 0.0 END AS slope,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(value, x) ELSE avg(value) END AS intercept
FROM p GROUP BY vin, cell
