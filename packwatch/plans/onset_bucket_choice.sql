-- The bucket where growth started.
WITH s AS (
  SELECT *, lag(slope) OVER w AS prev, lag(id) OVER w AS prev_id
  FROM {{staggered_bucket_slopes}} q WINDOW w AS (PARTITION BY vin, cell, grid ORDER BY id)
),
r AS (
  SELECT *,
    CASE WHEN id = 0 OR prev_id IS NULL OR prev_id <> id - 1 THEN NULL
         WHEN slope IS NULL OR prev IS NULL THEN NULL
         WHEN prev = 0 THEN CASE WHEN slope <> 0 THEN CAST('inf' AS DOUBLE) END
         ELSE abs(slope / prev) END AS ratio,
    (id = 0 AND min_value < 3 AND max_value - min_value > 1.5) AS early
  FROM s
)
SELECT vin, cell, grid, id, early, ratio FROM r
WHERE early OR coalesce(slope > 0.05, FALSE)
QUALIFY row_number() OVER (PARTITION BY vin, cell ORDER BY early DESC, ratio DESC NULLS LAST, grid, id) = 1
