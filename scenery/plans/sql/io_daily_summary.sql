WITH e AS (SELECT DISTINCT * FROM io_log)
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, operation,
       CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS failures,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE success), 0) AS BIGINT) AS bytes,
       avg(duration_ms) AS mean_duration_ms,
       CAST(count(DISTINCT lower(regexp_replace("user", '^\s+|\s+$', '', 'g'))) AS BIGINT) AS users
FROM e GROUP BY ALL
