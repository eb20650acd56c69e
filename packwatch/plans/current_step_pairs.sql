-- Frame pairs whose current changes by at least a tenth of pack capacity, numbered into segments.
WITH n AS (
  SELECT *, lead(current_a) OVER w AS next_i, lead(cell_mv) OVER w AS next_mv,
         CAST(nullif(regexp_extract(pkg_type, '_(\d+)Ah', 1), '') AS DOUBLE) AS cap
  FROM {{resistance_clean_frames}} c WINDOW w AS (PARTITION BY vin, day, subsystem ORDER BY rowkey)
),
k AS (
  SELECT *, abs(next_i - current_a) AS d_current FROM n WHERE abs(next_i - current_a) >= cap / 10
),
b AS (
  SELECT *, CASE WHEN date_diff('second', lag(ts) OVER w, ts) >= 11 THEN 1 ELSE 0 END AS brk
  FROM k WINDOW w AS (PARTITION BY vin, day, subsystem ORDER BY rowkey)
)
SELECT rowkey, vin, day, subsystem, ts, mileage_km, d_current, cell_mv, next_mv, CAST(brk AS INTEGER) AS brk,
       CAST(sum(brk) OVER (PARTITION BY vin, day, subsystem ORDER BY rowkey
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS segment
FROM b
