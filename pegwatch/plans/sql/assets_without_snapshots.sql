-- Dimension rows with no price history.
SELECT * FROM coins c WHERE NOT EXISTS (SELECT 1 FROM price_snapshots s WHERE s.coin_id = c.coin_id)
