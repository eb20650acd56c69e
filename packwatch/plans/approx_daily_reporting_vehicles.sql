-- Frames and distinct reporting vehicles per day.
SELECT pt, count(*) AS frames, count(DISTINCT vin) AS vehicles FROM vehicle_frames GROUP BY pt
