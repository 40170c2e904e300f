-- The asset dimension after merging the valid feed records.
WITH recs AS (
    SELECT fetched_at, page_no, seq, id AS coin_id, upper(coalesce(symbol, '')) AS symbol, name, image AS image_url
    FROM {{parse_market_pages}} p
    WHERE id IS NOT NULL AND id <> '' AND current_price IS NOT NULL AND market_cap IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY fetched_at DESC, page_no DESC, seq DESC) AS rn,
           min(fetched_at) OVER (PARTITION BY coin_id) AS first_fetched
    FROM recs
), latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT coalesce(c.coin_id, l.coin_id) AS coin_id,
       CASE WHEN c.coin_id IS NULL OR c.last_updated_at < l.fetched_at THEN l.symbol ELSE c.symbol END AS symbol,
       CASE WHEN c.coin_id IS NULL OR c.last_updated_at < l.fetched_at THEN l.name ELSE c.name END AS name,
       CASE WHEN c.coin_id IS NULL OR c.last_updated_at < l.fetched_at THEN l.image_url ELSE c.image_url END AS image_url,
       CASE WHEN c.coin_id IS NULL THEN l.first_fetched ELSE c.first_seen_at END AS first_seen_at,
       CASE WHEN c.coin_id IS NULL OR c.last_updated_at < l.fetched_at THEN l.fetched_at ELSE c.last_updated_at END
           AS last_updated_at
FROM coins c FULL OUTER JOIN latest l ON c.coin_id = l.coin_id
