WITH j AS (SELECT DISTINCT job_id, path FROM jobs),
f AS (SELECT DISTINCT path FROM image_files)
SELECT 'missing_file' AS kind, job_id, path FROM j WHERE path NOT IN (SELECT path FROM f)
UNION ALL
SELECT 'orphan_file' AS kind,
       regexp_extract(path, '^/data/processed/uploads/([^/]+)/([^/]+)$', 1) AS job_id, path
FROM f
WHERE regexp_matches(path, '^/data/processed/uploads/[^/]+/[^/]+$')
  AND path NOT IN (SELECT path FROM j)
