-- Newest-batch rows priced within [0.95, 1.05].
SELECT coin_id, symbol, name, price_usd, market_cap_rank FROM {{latest_market_batch}} b
WHERE price_usd BETWEEN 0.95::DOUBLE AND 1.05::DOUBLE
