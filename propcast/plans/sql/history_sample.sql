-- Positive weekly values per fantasy position and yardage statistic; QB passing needs > 10 attempts.
SELECT position, statistic, value FROM (
  SELECT position, attempts, 'passing_yards' AS statistic, CAST(passing_yards AS DOUBLE) AS value FROM player_weekly
  UNION ALL SELECT position, attempts, 'rushing_yards', CAST(rushing_yards AS DOUBLE) FROM player_weekly
  UNION ALL SELECT position, attempts, 'receiving_yards', CAST(receiving_yards AS DOUBLE) FROM player_weekly
) s
WHERE position IN ('QB', 'RB', 'WR', 'TE') AND value > 0
  AND (NOT (position = 'QB' AND statistic = 'passing_yards') OR attempts > 10)
