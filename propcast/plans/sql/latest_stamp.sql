-- Newest stamp of the offers table.
SELECT max("timestamp") AS max_timestamp FROM price_offers
