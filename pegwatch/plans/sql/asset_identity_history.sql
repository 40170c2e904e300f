WITH states AS (
  SELECT coin_id, last_updated_at AS since, symbol, name, image_url FROM coins
  UNION ALL
  SELECT f.coin_id, f.fetched_at, f.symbol, f.name, f.image_url
  FROM (SELECT * FROM {{feed_asset_records}} QUALIFY row_number() OVER (PARTITION BY coin_id, fetched_at ORDER BY page_no DESC, seq DESC) = 1) f
  LEFT JOIN coins c USING (coin_id) WHERE c.coin_id IS NULL OR f.fetched_at > c.last_updated_at),
marked AS (
  SELECT *, (row_number() OVER w) = 1 OR lag(symbol) OVER w IS DISTINCT FROM symbol OR lag(name) OVER w IS DISTINCT FROM name
            OR lag(image_url) OVER w IS DISTINCT FROM image_url AS starts
  FROM states WINDOW w AS (PARTITION BY coin_id ORDER BY since))
SELECT coin_id, since AS valid_from, lead(since) OVER (PARTITION BY coin_id ORDER BY since) AS valid_to, symbol, name, image_url
FROM marked WHERE starts
