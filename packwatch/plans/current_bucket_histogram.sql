-- Frames per vehicle-day and current band.
SELECT vin, day,
       CASE WHEN current_a < 0 THEN -1 WHEN current_a >= 50 THEN 5
            ELSE CAST(floor(current_a / 10) AS INTEGER) END AS bucket,
       count(*) AS frames
FROM {{_distinct_frames}} f WHERE current_a IS NOT NULL
GROUP BY ALL
