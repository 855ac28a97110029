-- Distinct non-empty sportsbook names equal to no roster display name.
SELECT participant_name AS name FROM price_offers WHERE participant_name <> ''
EXCEPT
SELECT display_name FROM roster WHERE display_name IS NOT NULL
