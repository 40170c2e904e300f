WITH r AS (
  SELECT a.coin_id, a.snapshot_timestamp AS h, a.price_usd AS p, a.market_cap, a.price_usd / b.price_usd - 1 AS r
  FROM price_snapshots a JOIN price_snapshots b
    ON a.coin_id = b.coin_id AND b.snapshot_timestamp = a.snapshot_timestamp - INTERVAL 1 HOUR
  WHERE a.price_usd > 0 AND b.price_usd > 0),
pairs AS (
  SELECT a.coin_id, c.coin_id AS commodity_id, corr(a.r, c.r) AS correlation, count(*) AS common_hours,
         arg_max(a.p / c.p, a.h) AS price_ratio, arg_max(a.market_cap, a.h) AS market_cap
  FROM r a JOIN r c USING (h)
  WHERE a.coin_id NOT IN (SELECT coin_id FROM commodity_registry) AND c.coin_id IN (SELECT coin_id FROM commodity_registry)
  GROUP BY 1, 2 HAVING count(*) >= 24 AND min(a.r) < max(a.r) AND min(c.r) < max(c.r))
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY round(correlation, 12) DESC, commodity_id) = 1
