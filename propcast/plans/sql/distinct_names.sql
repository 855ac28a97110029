-- Distinct non-empty names on each side.
SELECT 'sportsbook' AS source, count(DISTINCT participant_name) AS name_count FROM price_offers WHERE participant_name <> ''
UNION ALL
SELECT 'roster', count(DISTINCT display_name) FROM roster WHERE display_name <> ''
