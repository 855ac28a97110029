-- Over and under rows of the nine paired markets in the latest run, odds as INT.
SELECT participant_name, subcategory_name, outcome_label, outcome_line,
       CASE WHEN regexp_matches(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-'), '^[+-]?[0-9]+$') THEN TRY_CAST(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-') AS INTEGER) END AS odds, "timestamp"
FROM price_offers
WHERE "timestamp" > (SELECT max("timestamp") FROM price_offers) - INTERVAL 15 MINUTE
  AND outcome_label IN ('Over', 'Under')
  AND subcategory_name IN ('FG Made', 'Interceptions O/U', 'Pass TDs O/U', 'Pass Yards O/U',
                           'Rec Yards O/U', 'Receptions', 'Rush + Rec Yards O/U', 'Rush Yards O/U', 'PAT Made')
