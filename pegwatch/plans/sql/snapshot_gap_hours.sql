-- Hours between the first and last snapshot with no snapshot, and failed runs logged in them.
WITH bounds AS (SELECT min(snapshot_timestamp) AS lo, max(snapshot_timestamp) AS hi FROM price_snapshots),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS gap_hour FROM bounds)
SELECT h.gap_hour,
       (SELECT count(*) FROM pipeline_runs r
        WHERE r.status = 'failed' AND r.run_at >= h.gap_hour AND r.run_at < h.gap_hour + INTERVAL 1 HOUR)::BIGINT
           AS failed_runs
FROM hours h
WHERE NOT EXISTS (SELECT 1 FROM price_snapshots s WHERE s.snapshot_timestamp = h.gap_hour)
