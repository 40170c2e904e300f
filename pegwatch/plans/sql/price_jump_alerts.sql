-- Consecutive snapshots of an asset whose price moved by more than 50 percent, or left zero.
WITH s AS (
    SELECT coin_id, snapshot_timestamp, price_usd,
           lag(snapshot_timestamp) OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp) AS previous_timestamp,
           lag(price_usd) OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp) AS previous_price
    FROM price_snapshots
), c AS (
    SELECT *, CASE WHEN previous_price <> 0
                   THEN (price_usd - previous_price) / abs(previous_price) * 100.0::DOUBLE END AS change_pct
    FROM s WHERE previous_price IS NOT NULL
)
SELECT coin_id, snapshot_timestamp, previous_timestamp, previous_price, price_usd, change_pct FROM c
WHERE abs(change_pct) > 50 OR (previous_price = 0 AND price_usd <> 0)
