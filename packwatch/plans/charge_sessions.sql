-- Charging frames of a vehicle, cut where over 300 seconds pass between two of them.
WITH c AS (
  SELECT vin, ts, rowkey, soc, coalesce(current_a, 0) AS a,
         date_diff('second', lag(ts) OVER w, ts) AS dt
  FROM {{_distinct_frames}} f WHERE charging_status = 1
  WINDOW w AS (PARTITION BY vin ORDER BY ts, rowkey)
),
s AS (
  SELECT *, sum(CASE WHEN dt <= 300 THEN 0 ELSE 1 END) OVER (PARTITION BY vin ORDER BY ts, rowkey) AS session FROM c
),
g AS (
  SELECT vin, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS frames,
         -sum(CASE WHEN dt <= 300 THEN a * dt ELSE 0 END) / 3600 AS charged_ah,
         first(soc ORDER BY ts, rowkey) FILTER (soc IS NOT NULL) AS soc_start,
         last(soc ORDER BY ts, rowkey) FILTER (soc IS NOT NULL) AS soc_end
  FROM s GROUP BY vin, session
)
SELECT *, CASE WHEN soc_end > soc_start THEN charged_ah / (soc_end - soc_start) * 100 END AS capacity_ah FROM g
