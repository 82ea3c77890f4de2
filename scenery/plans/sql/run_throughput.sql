WITH w AS (SELECT regexp_extract(path, '^/data/processed/([^/]+)/', 1) AS job_id, path, timestamp
           FROM io_log
           WHERE success AND operation = 'write' AND regexp_matches(path, '^/data/processed/[^/]+/')),
g AS (SELECT job_id,
             count(DISTINCT CASE WHEN regexp_matches(path, '^/data/processed/[^/]+/tiles/[^/]+_enhanced\.png$')
                                 THEN path END) AS n,
             (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS s
      FROM w WHERE job_id <> 'uploads' GROUP BY job_id)
SELECT job_id, CAST(n AS BIGINT) AS num_tiles, s AS seconds, n / greatest(s, 0.000001) AS tiles_per_sec
FROM g WHERE n > 0
