WITH pages AS (
  SELECT DISTINCT fetched_at, page_no, trim(body, E' \t\n\r') AS b FROM market_pages
  WHERE coalesce(try(json_valid(trim(body, E' \t\n\r'))), false) AND json_type(trim(body, E' \t\n\r')) = 'ARRAY'),
objects AS (
  SELECT row_number() OVER () AS id, fetched_at, o
  FROM (SELECT fetched_at, unnest(json_extract(b, '$[*]')) AS o FROM pages) WHERE json_type(o) = 'OBJECT'),
entries AS (SELECT o.id, o.fetched_at, e.key AS field, e.type AS t FROM objects o, json_each(o.o) e),
typed AS (
  SELECT DISTINCT id, fetched_at, field,
         CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number' ELSE lower(t) END AS json_type
  FROM entries),
lacking AS (
  SELECT o.id, o.fetched_at, f.field, 'missing' AS json_type FROM objects o, (SELECT DISTINCT field FROM entries) f
  WHERE NOT EXISTS (FROM entries e WHERE e.id = o.id AND e.field = f.field))
SELECT field, json_type, count(*) AS objects, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (FROM typed UNION ALL FROM lacking) GROUP BY 1, 2
