-- First record per (coin_id, hour) by (fetched_at, page_no, seq), when the key is not stored.
WITH firsts AS (
    SELECT *, row_number() OVER (PARTITION BY coin_id, snapshot_timestamp ORDER BY fetched_at, page_no, seq) AS rn
    FROM {{clean_feed_records}} r
)
SELECT coin_id, snapshot_timestamp, price_usd, market_cap, volume_24h, price_change_pct_24h,
       circulating_supply, market_cap_rank
FROM firsts f
WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM price_snapshots s WHERE s.coin_id = f.coin_id AND s.snapshot_timestamp = f.snapshot_timestamp)
