-- Anytime touchdown points: -ln(fair under) at line 0.5, 11% haircut, 6 points per TD.
WITH td AS (
  SELECT DISTINCT participant_name, CASE WHEN regexp_matches(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-'), '^[+-]?[0-9]+$') THEN TRY_CAST(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-') AS INTEGER) END AS over_odds, "timestamp"
  FROM price_offers
  WHERE "timestamp" > (SELECT max("timestamp") FROM price_offers) - INTERVAL 15 MINUTE
    AND subcategory_name = 'TD Scorer' AND offer_label = 'Anytime TD Scorer'
), p AS (
  SELECT *, 1 / CASE WHEN over_odds > 0 THEN 1 + over_odds / 100.0 WHEN over_odds < 0 THEN 1 + 100.0 / abs(over_odds) END AS a,
            1 / CASE WHEN -over_odds > 0 THEN 1 - over_odds / 100.0 WHEN -over_odds < 0 THEN 1 + 100.0 / abs(over_odds) END AS b
  FROM td
)
SELECT participant_name, over_odds, "timestamp", -ln(b / (a + b)) * 0.89 AS td_mean,
       round_even(-ln(b / (a + b)) * 0.89 * 6 * 10, 0) / 10 AS td_points
FROM p
