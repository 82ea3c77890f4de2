WITH ev AS (SELECT DISTINCT job_id, seq, ts, state FROM job_events),
runs AS (SELECT *, lead(ts) OVER (PARTITION BY job_id ORDER BY ts, seq) AS next_ts, max(ts) OVER () AS now FROM ev)
SELECT job_id, seq, ts AS started_at,
       CASE WHEN next_ts <= ts + INTERVAL 2 HOUR THEN 'ended' WHEN now > ts + INTERVAL 2 HOUR THEN 'timed_out' ELSE 'running' END AS outcome,
       CASE WHEN next_ts <= ts + INTERVAL 2 HOUR THEN next_ts WHEN now > ts + INTERVAL 2 HOUR THEN ts + INTERVAL 2 HOUR END AS ended_at
FROM runs WHERE state = 'STARTED'
