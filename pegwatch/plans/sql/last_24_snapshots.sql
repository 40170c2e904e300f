-- Each asset's 24 newest snapshots, numbered newest first.
SELECT coin_id, snapshot_timestamp, price_usd, rn::INTEGER AS rn
FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp DESC) AS rn FROM price_snapshots)
WHERE rn <= 24
