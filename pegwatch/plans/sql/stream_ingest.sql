-- The price history after streaming every page in landing order: per new (coin_id, hour) key the
-- valid record of the earliest-landed page wins (ties by page id, then array position).
WITH pages AS (
    SELECT fetched_at, page_no, trim(body, E' \t\n\r') AS b, min(landed_at) AS landed_at,
           arg_min(page_id, landed_at) AS page_id
    FROM market_pages
    WHERE coalesce(try(json_valid(trim(body, E' \t\n\r'))), false)
      AND json_type(trim(body, E' \t\n\r')) = 'ARRAY' AND json_array_length(trim(body, E' \t\n\r')) > 0
    GROUP BY fetched_at, page_no, trim(body, E' \t\n\r')
), elems AS (
    SELECT fetched_at, landed_at, page_id, (i - 1)::INTEGER AS seq, json_extract(b, '$[' || (i - 1) || ']') AS o
    FROM pages, range(1, json_array_length(b)::BIGINT + 1) t(i)
), recs AS (
    SELECT fetched_at, landed_at, page_id, seq,
           CASE WHEN json_type(o, '$.id') = 'VARCHAR' THEN o ->> '$.id' END AS coin_id,
           CASE WHEN json_type(o, '$.current_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (o ->> '$.current_price')::DOUBLE END AS price_usd,
           CASE WHEN json_type(o, '$.market_cap') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (o ->> '$.market_cap')::DOUBLE END AS market_cap,
           CASE WHEN json_type(o, '$.total_volume') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (o ->> '$.total_volume')::DOUBLE END AS volume_24h,
           CASE WHEN json_type(o, '$.price_change_percentage_24h') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (o ->> '$.price_change_percentage_24h')::DOUBLE END AS price_change_pct_24h,
           CASE WHEN json_type(o, '$.circulating_supply') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (o ->> '$.circulating_supply')::DOUBLE END AS circulating_supply,
           CASE WHEN json_type(o, '$.market_cap_rank') IN ('UBIGINT', 'BIGINT') THEN (o ->> '$.market_cap_rank')::INTEGER END AS market_cap_rank
    FROM elems WHERE json_type(o) = 'OBJECT'
), valid AS (
    SELECT *, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS snapshot_timestamp FROM recs
    WHERE coin_id IS NOT NULL AND coin_id <> '' AND price_usd IS NOT NULL AND market_cap IS NOT NULL
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY coin_id, snapshot_timestamp ORDER BY landed_at, page_id, seq) AS rn
    FROM valid
)
SELECT coin_id, snapshot_timestamp, price_usd, market_cap, volume_24h, price_change_pct_24h, circulating_supply,
       market_cap_rank
FROM price_snapshots
UNION ALL
SELECT coin_id, snapshot_timestamp, price_usd, market_cap, volume_24h, price_change_pct_24h, circulating_supply,
       market_cap_rank
FROM firsts f
WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM price_snapshots s WHERE s.coin_id = f.coin_id AND s.snapshot_timestamp = f.snapshot_timestamp)
