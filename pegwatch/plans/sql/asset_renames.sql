-- Stored assets whose symbol, name or image the merged feed would change.
SELECT c.coin_id, c.symbol AS old_symbol, u.symbol AS new_symbol, c.name AS old_name, u.name AS new_name,
       c.image_url IS DISTINCT FROM u.image_url AS image_changed
FROM coins c JOIN {{upsert_assets}} u ON u.coin_id = c.coin_id
WHERE c.symbol IS DISTINCT FROM u.symbol OR c.name IS DISTINCT FROM u.name OR c.image_url IS DISTINCT FROM u.image_url
