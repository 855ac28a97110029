-- Anytime touchdown prices of the latest run with line 0.5 and negated under odds.
SELECT DISTINCT participant_name, 'TD Scorer' AS subcategory_name, CAST(0.5 AS DOUBLE) AS outcome_line,
       CASE WHEN regexp_matches(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-'), '^[+-]?[0-9]+$') THEN TRY_CAST(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-') AS INTEGER) END AS over_odds, -(CASE WHEN regexp_matches(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-'), '^[+-]?[0-9]+$') THEN TRY_CAST(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-') AS INTEGER) END) AS under_odds, "timestamp"
FROM price_offers
WHERE "timestamp" > (SELECT max("timestamp") FROM price_offers) - INTERVAL 15 MINUTE
  AND subcategory_name = 'TD Scorer' AND offer_label = 'Anytime TD Scorer'
