-- The values of fourteen columns by how they read.
WITH profiled(tablename, columnname, kind) AS (
    VALUES ('users', 'dob', 'date'), ('users', 'zip', 'number'), ('users', 'npi', 'number'),
        ('insurancedetail', 'startdate', 'date'), ('insurancedetail', 'enddate', 'date'),
        ('insurancedetail', 'groupno', 'number'), ('insurancedetail', 'subscriberno', 'number'),
        ('insurancedetail', 'copays', 'decimal'),
        ('enc', 'encdate', 'time'), ('enc', 'arrivedtime', 'time'), ('enc', 'waittime', 'time'),
        ('labdata', 'transdate', 'time'), ('labdata', 'colldate', 'time'), ('labdata', 'resultdate', 'time')
), cells(columnname, stored) AS (
    SELECT unnest(['dob', 'zip', 'npi']), unnest([dob, zip, npi]) FROM users
    UNION ALL
    SELECT unnest(['startdate', 'enddate', 'groupno', 'subscriberno', 'copays']),
        unnest([startdate, enddate, groupno, subscriberno, copays])
    FROM insurancedetail
    UNION ALL
    SELECT unnest(['encdate', 'arrivedtime', 'waittime']), unnest([encdate, arrivedtime, waittime])::DATE::VARCHAR
        FROM enc
    UNION ALL
    SELECT unnest(['transdate', 'colldate', 'resultdate']), unnest([transdate, colldate, resultdate])::DATE::VARCHAR
    FROM labdata
), classes AS (
    SELECT columnname, trim(stored, ' ') AS typed, try_strptime(typed, ['%m/%d/%Y', '%Y-%m-%d']) AS as_day, CASE
        WHEN typed IS NULL THEN 'null'
        WHEN typed = '' THEN 'blank'
        WHEN kind = 'number' AND NOT regexp_full_match(typed, '\d{1,18}') THEN 'unreadable'
        WHEN kind = 'decimal' AND NOT regexp_full_match(typed, '-?\d{1,8}(\.\d{1,6})?') THEN 'unreadable'
        WHEN kind IN ('number', 'decimal') THEN if(regexp_matches(typed, '[1-9]'), 'good', 'sentinel')
        WHEN kind = 'date' AND (as_day IS NULL OR typed LIKE '%0000%'
            OR NOT regexp_full_match(typed, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d')) THEN 'unreadable'
        ELSE if(as_day IN ('1900-01-01', '1901-01-01'), 'sentinel', 'good') END AS class
    FROM cells JOIN profiled USING (columnname)
)
SELECT tablename, columnname, count(*) FILTER (class = 'null') AS null_rows,
    count(*) FILTER (class = 'blank') AS blank_rows, count(*) FILTER (class = 'unreadable') AS unreadable_rows,
    count(*) FILTER (class = 'sentinel') AS sentinel_rows, count(*) FILTER (class = 'good') AS good_rows
FROM profiled
LEFT JOIN classes USING (columnname)
GROUP BY ALL
