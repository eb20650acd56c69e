-- Frames per vehicle-day and under/over-voltage flag pattern, with their share.
WITH f AS (
  SELECT vin, day, list_filter(fl, lambda x, i: list_position(fl, x) = i) AS flags
  FROM (SELECT *, list_transform(cell_mv, lambda x: CASE WHEN x <= 2500 THEN 1 WHEN x >= 4500 THEN 2 ELSE 0 END) AS fl
        FROM {{soc_clean_frames}} c) z
)
SELECT vin, day, flags, count(*) AS frames,
       count(*) / sum(count(*)) OVER (PARTITION BY vin, day) AS share
FROM f GROUP BY vin, day, flags
