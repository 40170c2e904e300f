-- Daily ledger health.
WITH r AS (SELECT *, CAST(run_at AT TIME ZONE 'UTC' AS DATE) AS run_date FROM pipeline_runs),
last_fail AS (
    SELECT run_date, error_message, row_number() OVER (PARTITION BY run_date ORDER BY run_at DESC, error_message DESC) AS rn
    FROM r WHERE status = 'failed'
)
SELECT r.run_date, count(*)::BIGINT AS runs, count(*) FILTER (WHERE status = 'success')::BIGINT AS successes,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failures,
       coalesce(sum(rows_inserted), 0)::BIGINT AS rows_inserted, avg(duration_seconds) AS avg_duration,
       max(duration_seconds) AS max_duration, any_value(f.error_message) AS last_error
FROM r LEFT JOIN last_fail f ON f.run_date = r.run_date AND f.rn = 1
GROUP BY r.run_date
