-- Roster players at a fantasy position whose name is the participant's, through the alias map.
WITH participants AS (
  SELECT participant_id, participant_name
  FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY "timestamp" DESC, participant_name DESC, participant_type DESC) AS rn
        FROM price_offers WHERE participant_id IS NOT NULL) newest
  WHERE rn = 1
),
named AS (
  SELECT p.*, coalesce((SELECT max(roster_name) FROM name_aliases a WHERE a.sportsbook_name = p.participant_name), participant_name) AS wanted
  FROM participants p
),
counted AS (
  SELECT n.participant_id, n.participant_name, count(r.player_id) AS c, max(r.player_id) AS player
  FROM named n LEFT JOIN roster r
    ON r.display_name = n.wanted AND n.participant_name <> '' AND r.position IN ('QB', 'RB', 'WR', 'TE')
  GROUP BY n.participant_id, n.participant_name
)
SELECT participant_id, participant_name, CASE WHEN c = 1 THEN player END AS player_id, CAST(c AS INTEGER) AS candidate_count,
       CASE WHEN c = 0 THEN 'unmatched' WHEN c = 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM counted
