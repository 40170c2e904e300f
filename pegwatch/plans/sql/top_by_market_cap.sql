-- The ten largest rows of the newest batch by cap, with turnover (0 for a zero cap).
SELECT coin_id, market_cap_rank, name, symbol, price_usd, market_cap, volume_24h,
       CASE WHEN volume_24h IS NULL THEN NULL WHEN market_cap = 0 THEN 0.0 ELSE volume_24h / market_cap END AS turnover
FROM {{latest_market_batch}} b ORDER BY market_cap DESC, coin_id LIMIT 10
