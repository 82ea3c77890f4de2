WITH ok AS (SELECT path, max(CASE WHEN operation = 'write' THEN timestamp END) AS lw,
                   max(CASE WHEN operation = 'delete' THEN timestamp END) AS ld
            FROM io_log WHERE success GROUP BY path),
st AS (SELECT path FROM ok WHERE lw IS NOT NULL AND (ld IS NULL OR ld <= lw)),
t AS (SELECT regexp_extract(path, '^/data/processed/([^/]+)/tiles/([^/]+)$', 1) AS job_id,
             regexp_extract(path, '^/data/processed/([^/]+)/tiles/([^/]+)$', 2) AS name
      FROM st WHERE regexp_matches(path, '^/data/processed/[^/]+/tiles/[^/]+$')),
n AS (SELECT job_id, list_sort(list(DISTINCT name)) AS tiles FROM t
      WHERE suffix(name, '.png') OR suffix(name, '.tif') OR suffix(name, '.jpg') GROUP BY job_id)
SELECT j.job_id, coalesce(n.tiles, CAST([] AS VARCHAR[])) AS tiles
FROM (SELECT DISTINCT job_id FROM jobs) j LEFT JOIN n ON j.job_id = n.job_id
