-- Valid feed records (an id that is not '', a price and a cap) as hourly snapshot rows.
SELECT fetched_at, page_no, seq, id AS coin_id,
       date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS snapshot_timestamp,
       current_price AS price_usd, market_cap, total_volume AS volume_24h,
       price_change_percentage_24h AS price_change_pct_24h, circulating_supply, market_cap_rank
FROM {{parse_market_pages}} p
WHERE id IS NOT NULL AND id <> '' AND current_price IS NOT NULL AND market_cap IS NOT NULL
