-- For each day of the history: the stablecoin test on each asset's 24 newest rows before the next day.
WITH days AS (
    SELECT unnest(generate_series(min(CAST(snapshot_timestamp AT TIME ZONE 'UTC' AS DATE)),
                                  max(CAST(snapshot_timestamp AT TIME ZONE 'UTC' AS DATE)), INTERVAL 1 DAY))::DATE AS day
    FROM price_snapshots
), ranked AS (
    SELECT d.day, s.coin_id, s.price_usd,
           row_number() OVER (PARTITION BY d.day, s.coin_id ORDER BY s.snapshot_timestamp DESC) AS rn
    FROM days d JOIN price_snapshots s ON CAST(s.snapshot_timestamp AT TIME ZONE 'UTC' AS DATE) <= d.day
), stats AS (
    SELECT day, coin_id, count(*)::BIGINT AS n_snapshots, min(price_usd) AS min_p, max(price_usd) AS max_p,
           avg(price_usd) AS avg_p
    FROM ranked WHERE rn <= 24 GROUP BY day, coin_id
)
SELECT * FROM stats
WHERE n_snapshots >= 3 AND min_p >= 0.95::DOUBLE AND max_p <= 1.05::DOUBLE
  AND avg_p >= 0.97::DOUBLE AND avg_p <= 1.03::DOUBLE
