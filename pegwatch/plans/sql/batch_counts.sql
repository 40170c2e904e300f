-- Per fetch time: records received, kept and dropped, assets touched and snapshots inserted.
WITH recs AS (SELECT * FROM {{parse_market_pages}} p),
kept AS (SELECT * FROM {{clean_feed_records}} c),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY coin_id, snapshot_timestamp ORDER BY fetched_at, page_no, seq) AS rn
    FROM kept
), inserted AS (
    SELECT fetched_at, count(*) AS n FROM firsts f
    WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM price_snapshots s
                                 WHERE s.coin_id = f.coin_id AND s.snapshot_timestamp = f.snapshot_timestamp)
    GROUP BY fetched_at
), received AS (SELECT fetched_at, count(*) AS n FROM recs GROUP BY fetched_at),
kept_n AS (SELECT fetched_at, count(*) AS n, count(DISTINCT coin_id) AS a FROM kept GROUP BY fetched_at),
batches AS (SELECT DISTINCT fetched_at FROM market_pages)
SELECT b.fetched_at, coalesce(r.n, 0)::BIGINT AS rows_received, coalesce(k.n, 0)::BIGINT AS rows_kept,
       (coalesce(r.n, 0) - coalesce(k.n, 0))::BIGINT AS rows_dropped, coalesce(k.a, 0)::BIGINT AS assets_touched,
       coalesce(i.n, 0)::BIGINT AS snapshots_inserted
FROM batches b LEFT JOIN received r USING (fetched_at) LEFT JOIN kept_n k USING (fetched_at)
LEFT JOIN inserted i USING (fetched_at)
