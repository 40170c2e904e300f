-- Pages overtaken by a page fetched later that landed earlier.
SELECT p.page_id, p.fetched_at, p.landed_at,
       floor((epoch_us(p.landed_at) - epoch_us(p.fetched_at)) / 1000000)::BIGINT AS lateness_seconds,
       count(*)::BIGINT AS overtaken_by
FROM market_pages p JOIN market_pages q ON q.fetched_at > p.fetched_at AND q.landed_at < p.landed_at
GROUP BY p.page_id, p.fetched_at, p.landed_at
