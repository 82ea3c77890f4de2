WITH ev AS (SELECT DISTINCT * FROM job_events),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ts DESC, seq DESC) AS rn
                       FROM ev) WHERE rn = 1)
SELECT job_id,
       CASE state WHEN 'PENDING' THEN 'queued' WHEN 'STARTED' THEN 'processing'
            WHEN 'RETRY' THEN 'processing' WHEN 'SUCCESS' THEN 'completed'
            WHEN 'FAILURE' THEN 'failed' ELSE state END AS status,
       error, ts AS updated_at
FROM cur
