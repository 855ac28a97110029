-- Payloads never stored, and those whose stored ETag differs from the body's digest.
SELECT p.file_name, md5(p.body) AS digest, m.path IS NULL AS is_new,
       coalesce(m.path IS NOT NULL AND trim(m.etag, '"') <> md5(p.body), false) AS is_changed
FROM snapshot_payloads p
LEFT JOIN object_manifest m
  ON m.path = 'raw/' || split_part(p.file_name, '_', 1) || '/' || p.file_name
