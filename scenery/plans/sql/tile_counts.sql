WITH ok AS (SELECT path, max(CASE WHEN operation = 'write' THEN timestamp END) AS lw,
                   max(CASE WHEN operation = 'delete' THEN timestamp END) AS ld
            FROM io_log WHERE success GROUP BY path),
st AS (SELECT path FROM ok WHERE lw IS NOT NULL AND (ld IS NULL OR ld <= lw)),
t AS (SELECT regexp_extract(path, '^/data/processed/([^/]+)/tiles/([^/]+)$', 1) AS job_id,
             regexp_extract(path, '^/data/processed/([^/]+)/tiles/([^/]+)$', 2) AS name, path
      FROM st WHERE regexp_matches(path, '^/data/processed/[^/]+/tiles/[^/]+$'))
SELECT job_id, CAST(count(DISTINCT path) AS BIGINT) AS total,
       CAST(count(DISTINCT CASE WHEN suffix(name, '_original.png') THEN path END) AS BIGINT) AS original,
       CAST(count(DISTINCT CASE WHEN suffix(name, '_enhanced.png') THEN path END) AS BIGINT) AS enhanced
FROM t GROUP BY job_id
