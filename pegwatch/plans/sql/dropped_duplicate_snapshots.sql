-- Valid records that first-write-wins does not insert, with the reason and the price gap to the winner.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY coin_id, snapshot_timestamp ORDER BY fetched_at, page_no, seq) AS rn,
           first_value(price_usd) OVER (PARTITION BY coin_id, snapshot_timestamp ORDER BY fetched_at, page_no, seq) AS w_price
    FROM {{clean_feed_records}} c
)
SELECT r.fetched_at, r.page_no, r.seq, r.coin_id, r.snapshot_timestamp,
       CASE WHEN s.coin_id IS NOT NULL THEN 'already_stored' ELSE 'earlier_record' END AS reason,
       r.price_usd - CASE WHEN s.coin_id IS NOT NULL THEN s.price_usd ELSE r.w_price END AS price_diff
FROM r LEFT JOIN price_snapshots s ON s.coin_id = r.coin_id AND s.snapshot_timestamp = r.snapshot_timestamp
WHERE s.coin_id IS NOT NULL OR r.rn > 1
