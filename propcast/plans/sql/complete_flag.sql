-- Per positioned player: distinct priced modelled markets and completeness.
WITH sides AS (
  SELECT participant_name, subcategory_name, outcome_label, outcome_line, CASE WHEN regexp_matches(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-'), '^[+-]?[0-9]+$') THEN TRY_CAST(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-') AS INTEGER) END AS odds, "timestamp"
  FROM price_offers
  WHERE "timestamp" > (SELECT max("timestamp") FROM price_offers) - INTERVAL 15 MINUTE
    AND outcome_label IN ('Over', 'Under')
    AND subcategory_name IN ('FG Made', 'Interceptions O/U', 'Pass TDs O/U', 'Pass Yards O/U',
                             'Rec Yards O/U', 'Receptions', 'Rush + Rec Yards O/U', 'Rush Yards O/U', 'PAT Made')
), pairs AS (
  SELECT o.participant_name, o.subcategory_name, o.outcome_line, o.odds AS over_odds, u.odds AS under_odds, o."timestamp"
  FROM sides o JOIN sides u
    ON o.participant_name = u.participant_name AND o.subcategory_name = u.subcategory_name
  WHERE o.outcome_label = 'Over' AND u.outcome_label = 'Under'
), tds AS (
  SELECT participant_name, 'TD Scorer' AS subcategory_name, CAST(0.5 AS DOUBLE) AS outcome_line,
         CASE WHEN regexp_matches(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-'), '^[+-]?[0-9]+$') THEN TRY_CAST(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-') AS INTEGER) END AS over_odds, -(CASE WHEN regexp_matches(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-'), '^[+-]?[0-9]+$') THEN TRY_CAST(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-') AS INTEGER) END) AS under_odds, "timestamp"
  FROM price_offers
  WHERE "timestamp" > (SELECT max("timestamp") FROM price_offers) - INTERVAL 15 MINUTE
    AND subcategory_name = 'TD Scorer' AND offer_label = 'Anytime TD Scorer'
), board AS (
  SELECT * FROM pairs UNION SELECT * FROM tds
), positions AS (
  SELECT n.participant_name, coalesce(a.roster_name, n.participant_name) AS resolved_name, r.position
  FROM (SELECT DISTINCT participant_name FROM price_offers WHERE participant_name <> '') n
  LEFT JOIN (SELECT sportsbook_name, max(roster_name) AS roster_name FROM name_aliases GROUP BY 1) a
    ON a.sportsbook_name = n.participant_name
  LEFT JOIN (SELECT display_name, min(position) AS position FROM roster
             WHERE position IN ('QB', 'RB', 'WR', 'TE') GROUP BY 1) r
    ON r.display_name = coalesce(a.roster_name, n.participant_name)
), have AS (
  SELECT p.resolved_name, p.position, list(DISTINCT b.subcategory_name) AS markets
  FROM board b JOIN positions p USING (participant_name)
  WHERE p.position IS NOT NULL AND b.subcategory_name IN ('TD Scorer', 'Receptions', 'Pass TDs O/U', 'Interceptions O/U', 'Rush Yards O/U', 'Rec Yards O/U', 'Pass Yards O/U') AND b.over_odds IS NOT NULL AND b.under_odds IS NOT NULL
  GROUP BY 1, 2
)
SELECT resolved_name, position, CAST(len(markets) AS INTEGER) AS market_count,
  coalesce(len(list_filter(CASE position
    WHEN 'QB' THEN ['TD Scorer', 'Pass TDs O/U', 'Interceptions O/U', 'Rush Yards O/U', 'Pass Yards O/U']
    WHEN 'RB' THEN ['TD Scorer', 'Receptions', 'Rush Yards O/U', 'Rec Yards O/U']
    WHEN 'WR' THEN ['TD Scorer', 'Receptions', 'Rec Yards O/U']
    WHEN 'TE' THEN ['TD Scorer', 'Receptions', 'Rec Yards O/U'] END, lambda x: NOT list_contains(markets, x))) = 0, false) AS is_complete
FROM have
