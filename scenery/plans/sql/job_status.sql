WITH ev AS (SELECT DISTINCT * FROM job_events),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ts DESC, seq DESC) AS rn
                       FROM ev) WHERE rn = 1),
ids AS (SELECT job_id FROM jobs UNION SELECT job_id FROM job_events)
SELECT ids.job_id,
       coalesce(CASE cur.state WHEN 'PENDING' THEN 'queued' WHEN 'STARTED' THEN 'processing'
                WHEN 'RETRY' THEN 'processing' WHEN 'SUCCESS' THEN 'completed'
                WHEN 'FAILURE' THEN 'failed' ELSE cur.state END, 'queued') AS status,
       cur.error
FROM ids LEFT JOIN cur ON ids.job_id = cur.job_id
