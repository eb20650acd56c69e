-- Gap context rows with mileage, the previous row and the compressed day axis.
WITH p AS (
  SELECT *, CAST(date_diff('day', min(date) OVER (PARTITION BY vin, cell), date) AS INTEGER) AS x
  FROM {{_points}} q
),
g AS (
  SELECT vin, cell, date, x, value, mileage,
         CAST(date_diff('day', lag(date) OVER w, date) AS INTEGER) AS gap_days,
         avg(value) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS mean_before,
         avg(value) OVER (w ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS mean_after,
         CASE WHEN count(value) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) >= 2
              THEN round(regr_slope(value, x) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 9) END AS slope_before,
         CAST(row_number() OVER w - 1 AS INTEGER) AS n_before,
         lag(date) OVER w AS prev_date, lag(mileage) OVER w AS prev_mileage
  FROM p WINDOW w AS (PARTITION BY vin, cell ORDER BY date)
)
SELECT *, CAST(x - sum(CASE WHEN gap_days > 15 THEN gap_days - 1 ELSE 0 END)
               OVER (PARTITION BY vin, cell ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          AS INTEGER) AS x_c
FROM g
