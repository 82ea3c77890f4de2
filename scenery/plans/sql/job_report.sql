WITH j AS (SELECT job_id, any_value(path) AS path, any_value(submitted_at) AS submitted_at
           FROM jobs GROUP BY job_id),
ev AS (SELECT DISTINCT * FROM job_events),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ts DESC, seq DESC) AS rn
                       FROM ev) WHERE rn = 1),
agg AS (SELECT job_id, min(CASE WHEN state = 'STARTED' THEN ts END) AS started_at,
               count(DISTINCT CASE WHEN state = 'RETRY' THEN seq END) AS retries
        FROM ev GROUP BY job_id),
tiles AS (SELECT regexp_extract(path, '^/data/processed/([^/]+)/tiles/([^/]+)$', 1) AS job_id,
                 count(DISTINCT path) AS n
          FROM io_log
          WHERE success AND operation = 'write'
            AND regexp_matches(path, '^/data/processed/[^/]+/tiles/[^/]+_enhanced\.png$')
          GROUP BY 1)
SELECT j.job_id,
       coalesce(CASE cur.state WHEN 'PENDING' THEN 'queued' WHEN 'STARTED' THEN 'processing'
                WHEN 'RETRY' THEN 'processing' WHEN 'SUCCESS' THEN 'completed'
                WHEN 'FAILURE' THEN 'failed' ELSE cur.state END, 'queued') AS status,
       j.submitted_at, agg.started_at,
       CASE WHEN cur.state IN ('SUCCESS', 'FAILURE', 'REVOKED') THEN cur.ts END AS finished_at,
       CAST(coalesce(agg.retries, 0) AS BIGINT) AS retries,
       j.path IN (SELECT path FROM image_files) AS file_exists,
       CAST(coalesce(tiles.n, 0) AS BIGINT) AS tiles_written
FROM j LEFT JOIN cur ON j.job_id = cur.job_id
       LEFT JOIN agg ON j.job_id = agg.job_id
       LEFT JOIN tiles ON j.job_id = tiles.job_id
