-- Runs of consecutive Off-peg snapshots (|deviation| > 3 percent) of each asset classified Tier S now.
WITH h AS (
    SELECT coin_id, snapshot_timestamp, abs((price_usd - 1.0::DOUBLE) * 100.0::DOUBLE) AS dev,
           row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp) AS n_all
    FROM price_snapshots
    WHERE coin_id IN (SELECT coin_id FROM coin_classifications WHERE tier = 'TIER_S_STABLECOIN')
), off AS (
    SELECT *, n_all - row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_timestamp) AS island
    FROM h WHERE dev > 3
)
SELECT coin_id, min(snapshot_timestamp) AS break_start, max(snapshot_timestamp) AS break_end,
       count(*)::BIGINT AS snapshots, max(dev) AS worst_deviation_pct
FROM off GROUP BY coin_id, island
