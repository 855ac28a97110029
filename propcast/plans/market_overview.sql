SELECT
  subcategory_name,
  COUNT(*) AS offers,
  COUNT(DISTINCT participant_name) AS players,
  MIN(timestamp) AS first_seen,
  MAX(timestamp) AS last_seen
FROM price_offers
GROUP BY subcategory_name
