-- Each handler's working sessions.
WITH calls AS (
    SELECT userid, logdate, priority,
        coalesce(logdate > lag(logdate) OVER (PARTITION BY userid ORDER BY logdate) + INTERVAL 30 MINUTES, true)
            AS opens
    FROM workflow_records
    WHERE src = 'telenc' AND coalesce(deleteflag, 0) = 0 AND userid <> 0 AND year(logdate) >= 2000
)
SELECT userid, session_start, max(logdate) AS session_end, count(*) AS tickets, count(*) FILTER (priority > 0) AS urgent
FROM (SELECT *, max(logdate) FILTER (opens) OVER (PARTITION BY userid ORDER BY logdate) AS session_start FROM calls)
GROUP BY userid, session_start
