-- Feed records without an id, a price or a cap, with the first failing test.
SELECT fetched_at, page_no, seq, id,
       CASE WHEN id IS NULL OR id = '' THEN 'missing_id'
            WHEN current_price IS NULL THEN 'missing_price'
            ELSE 'missing_market_cap' END AS reason
FROM {{parse_market_pages}} p
WHERE id IS NULL OR id = '' OR current_price IS NULL OR market_cap IS NULL
