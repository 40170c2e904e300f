-- Hourly totals over the streamed history and the merged dimension, with the cap share of ticker BTC.
WITH h AS (SELECT * FROM {{stream_ingest}} s), c AS (SELECT * FROM {{upsert_assets}} u)
SELECT h.snapshot_timestamp, sum(h.market_cap)::DOUBLE AS total_market_cap,
       coalesce(sum(h.volume_24h), 0)::DOUBLE AS total_volume_24h, count(*)::BIGINT AS coin_count,
       CASE WHEN sum(h.market_cap) = 0 THEN 0.0
            ELSE 100.0 * coalesce(sum(CASE WHEN c.symbol = 'BTC' THEN h.market_cap END), 0) / sum(h.market_cap)
       END::DOUBLE AS dominance_pct
FROM h LEFT JOIN c USING (coin_id)
GROUP BY h.snapshot_timestamp
