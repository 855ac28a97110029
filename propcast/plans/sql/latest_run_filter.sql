-- Rows of the latest 15-minute run.
SELECT * FROM price_offers
WHERE "timestamp" > (SELECT max("timestamp") FROM price_offers) - INTERVAL 15 MINUTE
