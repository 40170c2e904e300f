-- Size and coverage of the stored history.
SELECT (SELECT count(*) FROM coins)::BIGINT AS coin_count, count(*)::BIGINT AS snapshot_count,
       count(DISTINCT snapshot_timestamp)::BIGINT AS distinct_hours,
       min(snapshot_timestamp) AS earliest, max(snapshot_timestamp) AS latest
FROM price_snapshots
