WITH j AS (SELECT job_id, any_value(path) AS path FROM jobs GROUP BY job_id),
ev AS (SELECT DISTINCT * FROM job_events),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ts DESC, seq DESC) AS rn
                       FROM ev) WHERE rn = 1)
SELECT j.job_id, j.path, cur.state AS last_state, cur.ts AS last_ts
FROM j LEFT JOIN cur ON j.job_id = cur.job_id
WHERE (cur.state IS NULL OR cur.state IN ('PENDING', 'STARTED', 'RETRY'))
  AND j.path IN (SELECT path FROM image_files)
