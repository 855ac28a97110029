-- Sportsbook names resolved through the alias map, with one roster position.
WITH positions AS (
  SELECT n.participant_name, coalesce(a.roster_name, n.participant_name) AS resolved_name, r.position
  FROM (SELECT DISTINCT participant_name FROM price_offers WHERE participant_name <> '') n
  LEFT JOIN (SELECT sportsbook_name, max(roster_name) AS roster_name FROM name_aliases GROUP BY 1) a
    ON a.sportsbook_name = n.participant_name
  LEFT JOIN (SELECT display_name, min(position) AS position FROM roster
             WHERE position IN ('QB', 'RB', 'WR', 'TE') GROUP BY 1) r
    ON r.display_name = coalesce(a.roster_name, n.participant_name)
)
SELECT * FROM positions
