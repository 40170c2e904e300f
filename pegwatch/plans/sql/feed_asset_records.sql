-- Valid feed records as asset rows with upper-cased symbols ('' when missing).
SELECT fetched_at, page_no, seq, id AS coin_id, upper(coalesce(symbol, '')) AS symbol, name, image AS image_url
FROM {{parse_market_pages}} p
WHERE id IS NOT NULL AND id <> '' AND current_price IS NOT NULL AND market_cap IS NOT NULL
