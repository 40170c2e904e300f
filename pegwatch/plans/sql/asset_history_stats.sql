-- Per asset over all history: count, first and last time, min, max and mean price.
SELECT coin_id, count(*)::BIGINT AS n_snapshots, min(snapshot_timestamp) AS first_snapshot,
       max(snapshot_timestamp) AS last_snapshot, min(price_usd) AS min_price, max(price_usd) AS max_price,
       avg(price_usd) AS avg_price
FROM price_snapshots GROUP BY coin_id
