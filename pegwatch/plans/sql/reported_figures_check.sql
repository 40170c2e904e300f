WITH gaps AS (
  SELECT b.coin_id, abs(b.price_change_pct_24h - 100 * (b.price_usd / a.price_usd - 1)) AS gap
  FROM price_snapshots b JOIN price_snapshots a
    ON a.coin_id = b.coin_id AND a.snapshot_timestamp = b.snapshot_timestamp - INTERVAL 24 HOUR AND a.price_usd > 0
  WHERE b.price_change_pct_24h IS NOT NULL),
changes AS (SELECT coin_id, count(*) AS n, avg(gap) AS mean_gap, max(gap) AS top_gap FROM gaps GROUP BY 1),
caps AS (
  SELECT coin_id, count(*) FILTER (price_usd * circulating_supply > 0) AS n,
         count(*) FILTER (price_usd * circulating_supply > 0 AND
                          abs(market_cap - price_usd * circulating_supply) > 0.01 * price_usd * circulating_supply) AS off
  FROM price_snapshots GROUP BY 1)
SELECT coin_id, coalesce(changes.n, 0) AS changes_compared, mean_gap AS avg_change_gap, top_gap AS max_change_gap,
       caps.n AS caps_compared, caps.off AS caps_off
FROM caps LEFT JOIN changes USING (coin_id)
