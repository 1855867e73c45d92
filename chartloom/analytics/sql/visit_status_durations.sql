-- The stays of each visit in each state.
WITH changes AS (
    SELECT encounterid, upper(trim(status, ' ')) AS state, logdate,
        row_number() OVER (PARTITION BY encounterid ORDER BY logdate, id) AS place
    FROM workflow_records
    WHERE src = 'encstatushistory' AND encounterid <> 0 AND year(logdate) >= 2000 AND trim(status, ' ') <> ''
), stays AS (
    SELECT encounterid, state, min(logdate) AS started, min(place) AS first_place
    FROM (SELECT *, place - row_number() OVER (PARTITION BY encounterid, state ORDER BY place) AS run FROM changes)
    GROUP BY encounterid, state, run
)
SELECT encounterid, (row_number() OVER visit)::INT AS ordinal, state AS status, started,
    lead(started) OVER visit AS ended, (epoch_us(ended) - epoch_us(started)) // 1000000 AS duration_seconds
FROM stays
WINDOW visit AS (PARTITION BY encounterid ORDER BY first_place)
