-- Every stored price twice.
SELECT * FROM price_offers UNION ALL SELECT * FROM price_offers
