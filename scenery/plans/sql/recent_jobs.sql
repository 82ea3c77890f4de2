WITH f AS (SELECT regexp_extract(path, '^/data/processed/([^/]+)/', 1) AS job_id, max(timestamp) AS m
           FROM io_log
           WHERE success AND operation IN ('write', 'delete')
             AND regexp_matches(path, '^/data/processed/[^/]+/')
           GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY m DESC, job_id) AS INTEGER) AS rank, job_id, m AS modified_at
FROM f WHERE job_id <> 'uploads'
ORDER BY m DESC, job_id LIMIT 5
