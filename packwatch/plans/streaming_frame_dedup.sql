-- Once the whole stream is consumed the result equals the batch result.
SELECT * FROM {{stale_frame_dedup}} b
