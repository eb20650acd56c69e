-- The 90 newest day partitions of the SOC feature history are kept.
SELECT pt, count(*) AS rows, row_number() OVER (ORDER BY pt DESC) <= 90 AS keep
FROM soc_history GROUP BY pt
