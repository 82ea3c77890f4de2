SELECT DISTINCT *, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM io_log
