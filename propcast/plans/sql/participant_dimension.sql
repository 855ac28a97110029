-- Latest name and type per participant id, first and last stamps, row count.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY participant_id
                               ORDER BY "timestamp" DESC, participant_name DESC, participant_type DESC) AS rn
  FROM price_offers WHERE participant_id IS NOT NULL
)
SELECT participant_id,
       max(CASE WHEN rn = 1 THEN participant_name END) AS participant_name,
       max(CASE WHEN rn = 1 THEN participant_type END) AS participant_type,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS offer_rows
FROM ranked GROUP BY participant_id
