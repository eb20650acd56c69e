-- Rest segments lasting more than 30 seconds.
SELECT vin, day, CAST(segment AS INTEGER) AS segment,
       min({'r': rowkey, 't': ts}).t AS start_ts, max({'r': rowkey, 't': ts}).t AS end_ts,
       date_diff('second', min({'r': rowkey, 't': ts}).t, max({'r': rowkey, 't': ts}).t) AS duration_s,
       count(*) AS frames
FROM {{_usable_rest_frames}} u
GROUP BY vin, pt, day, segment
HAVING duration_s > 30
