WITH f AS (
  SELECT path, operation, success, timestamp,
         CASE WHEN path LIKE '/data/input/%' THEN regexp_extract(path, '^/data/input/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)_original\.[^./]+$', ['d', 'id'])
              WHEN path LIKE '/data/output/%' THEN regexp_extract(path, '^/data/output/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)_enhanced\.png$', ['d', 'id'])
              WHEN path LIKE '/data/metadata/%' THEN regexp_extract(path, '^/data/metadata/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)\.json$', ['d', 'id']) END AS g
  FROM io_log),
p AS (
  SELECT try_cast(g.d AS DATE) AS run_date, g.id AS image_id, split_part(path, '/', 3) AS place,
         coalesce(max(timestamp) FILTER (operation = 'write' AND success) >=
                  coalesce(max(timestamp) FILTER (operation = 'delete' AND success), TIMESTAMP '1970-01-01'), false) AS stored
  FROM f WHERE g.id <> '' GROUP BY path, g HAVING bool_or(operation = 'write'))
SELECT run_date, image_id,
       coalesce(bool_or(stored) FILTER (place = 'input'), false) AS has_original,
       coalesce(bool_or(stored) FILTER (place = 'output'), false) AS has_enhanced,
       coalesce(bool_or(stored) FILTER (place = 'metadata'), false) AS has_metadata
FROM p WHERE run_date IS NOT NULL GROUP BY ALL
HAVING NOT (has_original AND has_enhanced AND has_metadata)
