-- How the cell voltages moved at each current step.
WITH s AS (
  SELECT *, CASE WHEN len(cell_mv) = len(next_mv)
                 THEN [sign(next_mv[i] - cell_mv[i]) FOR i IN range(1, len(cell_mv) + 1)] END AS signs
  FROM {{current_step_pairs}} p
),
c AS (
  SELECT *, len(list_filter(signs, lambda x: x = 1)) AS rising, len(list_filter(signs, lambda x: x = -1)) AS falling,
         len(list_filter(signs, lambda x: x = 0)) AS unchanged
  FROM s
)
SELECT rowkey, subsystem, vin, day, rising, falling, unchanged,
       coalesce(len(signs) > 0 AND (rising = len(signs) OR falling = len(signs)), false) AS same_direction
FROM c
