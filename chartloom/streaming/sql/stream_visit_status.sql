-- Every visit's current status.
SELECT DISTINCT ON (encounterid) encounterid, status, logdate, utclogdate, count(*) OVER visit AS changes,
    min(logdate) OVER visit AS first_logdate
FROM workflow_records
WHERE src = 'encstatushistory' AND encounterid <> 0
WINDOW visit AS (PARTITION BY encounterid)
ORDER BY logdate DESC NULLS LAST, utclogdate DESC NULLS LAST, id DESC
