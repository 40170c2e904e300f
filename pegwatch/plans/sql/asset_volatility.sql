WITH good AS (SELECT * FROM price_snapshots WHERE price_usd > 0),
returns AS (
  SELECT b.coin_id, b.price_usd / a.price_usd - 1 AS r
  FROM good b JOIN good a ON a.coin_id = b.coin_id AND a.snapshot_timestamp = b.snapshot_timestamp - INTERVAL 1 HOUR),
falls AS (
  SELECT coin_id, 100 * (1 - price_usd / max(price_usd) OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp)) AS fall
  FROM good)
SELECT coin_id, (SELECT count(*) FROM returns r WHERE r.coin_id = c.coin_id) AS returns,
       (SELECT 100 * stddev_samp(r) FROM returns r WHERE r.coin_id = c.coin_id) AS volatility_pct,
       (SELECT max(fall) FROM falls f WHERE f.coin_id = c.coin_id) AS max_drawdown_pct,
       CAST(count(*) < 24 AS INT) AS low_history
FROM price_snapshots c GROUP BY coin_id
