-- Stored prices as INT odds (zero and malformed are NULL), decimal odds and implied probability.
WITH o AS (
  SELECT participant_name, subcategory_name, outcome_label, outcome_oddsAmerican, "timestamp",
         NULLIF(CASE WHEN regexp_matches(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-'), '^[+-]?[0-9]+$') THEN TRY_CAST(replace(regexp_replace(outcome_oddsAmerican, '^\s+|\s+$', '', 'g'), '−', '-') AS INTEGER) END, 0) AS odds
  FROM price_offers
)
SELECT *, CASE WHEN odds > 0 THEN 1 + odds / 100.0 WHEN odds < 0 THEN 1 + 100.0 / abs(odds) END AS decimal_odds,
       CASE WHEN odds > 0 THEN 100.0 / (odds + 100.0) WHEN odds < 0 THEN -odds / (100.0 - odds) END AS implied_probability
FROM o
