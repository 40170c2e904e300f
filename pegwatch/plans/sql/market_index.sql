WITH hours AS (
  SELECT h, lag(h) OVER (ORDER BY h) AS previous FROM (SELECT DISTINCT snapshot_timestamp AS h FROM price_snapshots)),
steps AS (
  SELECT hours.h, count(b.coin_id) AS assets,
         coalesce(sum(b.market_cap * a.price_usd / b.price_usd) / sum(b.market_cap), 1) AS step
  FROM hours JOIN price_snapshots a ON a.snapshot_timestamp = hours.h
  LEFT JOIN price_snapshots b ON b.snapshot_timestamp = hours.previous AND b.coin_id = a.coin_id
       AND a.price_usd > 0 AND b.price_usd > 0 AND b.market_cap > 0
  GROUP BY hours.h)
SELECT h AS snapshot_timestamp, assets, 100 * product(step) OVER (ORDER BY h) AS index_level FROM steps
