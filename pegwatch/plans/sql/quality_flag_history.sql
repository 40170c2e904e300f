SELECT s.coin_id, s.snapshot_timestamp,
       CAST(coalesce(k.tier = 'TIER_S_STABLECOIN' AND abs(s.price_usd - 1) > 0.03, false) AS INT) AS flag_stablecoin_depeg,
       CAST(coalesce(k.tier IS DISTINCT FROM 'TIER_S_STABLECOIN' AND s.market_cap > 0
                     AND s.volume_24h > 5 * s.market_cap, false) AS INT) AS flag_extreme_turnover,
       CAST(coalesce(k.tier IS DISTINCT FROM 'TIER_S_STABLECOIN' AND s.market_cap > 0
                     AND s.volume_24h > 2 * s.market_cap AND s.volume_24h <= 5 * s.market_cap, false) AS INT) AS flag_high_turnover,
       CAST(coalesce(c.first_seen_at > s.snapshot_timestamp - INTERVAL 7 DAY, false) AS INT) AS flag_recent_listing,
       CAST((SELECT count(*) FROM price_snapshots e
             WHERE e.coin_id = s.coin_id AND e.snapshot_timestamp <= s.snapshot_timestamp) < 24 AS INT) AS flag_low_history
FROM price_snapshots s JOIN coins c USING (coin_id) LEFT JOIN coin_classifications k USING (coin_id)
