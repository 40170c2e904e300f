WITH hours AS (
  SELECT snapshot_timestamp AS h, lag(snapshot_timestamp) OVER (ORDER BY snapshot_timestamp) AS previous
  FROM (SELECT DISTINCT snapshot_timestamp FROM price_snapshots)),
marked AS (
  SELECT s.coin_id, s.snapshot_timestamp AS h,
         lag(s.snapshot_timestamp) OVER (PARTITION BY s.coin_id ORDER BY s.snapshot_timestamp)
           IS DISTINCT FROM hours.previous OR hours.previous IS NULL AS starts
  FROM price_snapshots s JOIN hours ON hours.h = s.snapshot_timestamp),
spans AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY coin_id ORDER BY h) AS span FROM marked)
SELECT coin_id, min(h) AS span_start, max(h) AS span_end, count(*) AS snapshots,
       max(h) = (SELECT max(snapshot_timestamp) FROM price_snapshots) AS still_listed
FROM spans GROUP BY coin_id, span
