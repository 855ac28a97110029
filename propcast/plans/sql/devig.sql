-- Fair probabilities and vig of each board pair.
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
), fair AS (
  SELECT *, 1 / CASE WHEN over_odds > 0 THEN 1 + over_odds / 100.0 WHEN over_odds < 0 THEN 1 + 100.0 / abs(over_odds) END AS a,
            1 / CASE WHEN under_odds > 0 THEN 1 + under_odds / 100.0 WHEN under_odds < 0 THEN 1 + 100.0 / abs(under_odds) END AS b
  FROM board
)
SELECT participant_name, subcategory_name, outcome_line, over_odds, under_odds, "timestamp",
       a / (a + b) AS fair_over, b / (a + b) AS fair_under, a + b - 1 AS vig
FROM fair
