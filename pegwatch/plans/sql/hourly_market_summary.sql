-- Totals per snapshot hour with the cap share of ticker AUR.
SELECT s.snapshot_timestamp, sum(s.market_cap)::DOUBLE AS total_market_cap,
       coalesce(sum(s.volume_24h), 0)::DOUBLE AS total_volume_24h, count(*)::BIGINT AS coin_count,
       CASE WHEN sum(s.market_cap) = 0 THEN 0.0
            ELSE 100.0 * coalesce(sum(CASE WHEN c.symbol = 'AUR' THEN s.market_cap END), 0) / sum(s.market_cap)
       END::DOUBLE AS dominance_pct
FROM price_snapshots s LEFT JOIN coins c USING (coin_id)
GROUP BY s.snapshot_timestamp
