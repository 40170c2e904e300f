-- The classification table after seeding every registry id as Tier 1 at the reporting time.
SELECT coin_id, tier, classification_source, classified_at, notes FROM coin_classifications
WHERE coin_id NOT IN (SELECT coin_id FROM commodity_registry)
UNION ALL
SELECT DISTINCT coin_id, 'TIER_1_CFTC', 'SEC/CFTC Release 33-11412', TIMESTAMPTZ '2026-05-01 00:00:00+00',
       'Classified as digital commodity, March 17 2026'
FROM commodity_registry
