-- Status of every landed page: ok (non-empty JSON array), empty ([]) or invalid.
SELECT page_id, fetched_at, page_no,
       CASE WHEN NOT coalesce(try(json_valid(trim(body, E' \t\n\r'))), false) THEN 'invalid'
            WHEN json_type(trim(body, E' \t\n\r')) <> 'ARRAY' THEN 'invalid'
            WHEN json_array_length(trim(body, E' \t\n\r')) > 0 THEN 'ok'
            ELSE 'empty' END AS status
FROM market_pages
