-- Hours where successful ledger inserts differ from the rows stored for the hour.
WITH l AS (
    SELECT date_trunc('hour', run_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
           coalesce(sum(rows_inserted) FILTER (WHERE status = 'success'), 0)::BIGINT AS ledger_rows
    FROM pipeline_runs GROUP BY 1
), s AS (SELECT snapshot_timestamp AS hour, count(*)::BIGINT AS stored_rows FROM price_snapshots GROUP BY 1)
SELECT coalesce(l.hour, s.hour) AS hour, coalesce(l.ledger_rows, 0)::BIGINT AS ledger_rows,
       coalesce(s.stored_rows, 0)::BIGINT AS stored_rows
FROM l FULL OUTER JOIN s ON l.hour = s.hour
WHERE coalesce(l.ledger_rows, 0) <> coalesce(s.stored_rows, 0)
