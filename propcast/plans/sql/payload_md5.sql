-- MD5 of each body and the number of other files with the same digest.
SELECT file_name, md5(body) AS digest, count(*) OVER (PARTITION BY md5(body)) - 1 AS same_as
FROM snapshot_payloads
