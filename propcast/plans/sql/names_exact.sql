-- Sportsbook names equal to a roster display name.
SELECT participant_name AS name FROM price_offers WHERE participant_name <> ''
INTERSECT
SELECT display_name FROM roster
