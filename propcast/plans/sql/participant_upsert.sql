-- Batches applied in order: the rows of each key's last batch, plus rows with no key.
SELECT batch_id, participant_id, participant_name, participant_type, updated_at
FROM participant_updates u
WHERE participant_id IS NULL
   OR batch_id = (SELECT max(batch_id) FROM participant_updates v WHERE v.participant_id = u.participant_id)
