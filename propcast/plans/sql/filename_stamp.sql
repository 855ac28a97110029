-- The 14-digit stamp of each file name, as text and timestamp, and the landing lag.
WITH s AS (SELECT file_name, landed_at, regexp_extract(file_name, '[0-9]{14}', 0) AS stamp FROM snapshot_payloads)
SELECT file_name, stamp, try_strptime(stamp, '%Y%m%d%H%M%S') AS snapshot_ts,
       CAST(epoch(landed_at) - epoch(try_strptime(stamp, '%Y%m%d%H%M%S')) AS BIGINT) AS lag_seconds
FROM s
