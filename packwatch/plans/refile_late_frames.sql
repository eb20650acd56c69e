-- Every frame once, under the day of its sending time.
SELECT * REPLACE (CASE WHEN regexp_full_match(sending_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                       THEN coalesce(strftime(try_strptime(sending_time, '%Y-%m-%d %H:%M:%S'), '%Y%m%d'), pt) ELSE pt END AS pt)
FROM vehicle_frames QUALIFY row_number() OVER (PARTITION BY rowkey) = 1
