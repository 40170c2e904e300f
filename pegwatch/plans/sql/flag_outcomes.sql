WITH flags AS (
  SELECT f.*, s.price_usd AS p, l.coin_id IS NOT NULL AS listed,
         CASE WHEN s.price_usd > 0 THEN 100 * (l.price_usd / s.price_usd - 1) END AS change
  FROM {{quality_flag_history}} f JOIN price_snapshots s USING (coin_id, snapshot_timestamp)
  LEFT JOIN price_snapshots l ON l.coin_id = f.coin_id AND l.snapshot_timestamp = f.snapshot_timestamp + INTERVAL 24 HOUR
  WHERE f.snapshot_timestamp + INTERVAL 24 HOUR IN (SELECT snapshot_timestamp FROM price_snapshots)),
named AS (
  SELECT 'flag_stablecoin_depeg' AS flag, listed, change FROM flags WHERE flag_stablecoin_depeg = 1
  UNION ALL SELECT 'flag_extreme_turnover', listed, change FROM flags WHERE flag_extreme_turnover = 1
  UNION ALL SELECT 'flag_high_turnover', listed, change FROM flags WHERE flag_high_turnover = 1
  UNION ALL SELECT 'flag_recent_listing', listed, change FROM flags WHERE flag_recent_listing = 1
  UNION ALL SELECT 'flag_low_history', listed, change FROM flags WHERE flag_low_history = 1
  UNION ALL SELECT 'none', listed, change FROM flags
  WHERE flag_stablecoin_depeg + flag_extreme_turnover + flag_high_turnover + flag_recent_listing + flag_low_history = 0)
SELECT n.flag, count(listed) AS snapshots, count(*) FILTER (listed) AS still_listed,
       median(change) AS median_change_pct, median(abs(change)) AS median_move_pct
FROM unnest(['flag_stablecoin_depeg', 'flag_extreme_turnover', 'flag_high_turnover', 'flag_recent_listing',
             'flag_low_history', 'none']) n(flag) LEFT JOIN named USING (flag)
GROUP BY n.flag
