-- Each distinct lab value against its reference range.
WITH measured AS (
    SELECT reportid, propid AS testid, trim(propvalue, ' ') AS valuetext,
        count(*) FILTER (lower(trim(flag, ' ')) IN ('h', 'hh', 'l', 'll', 'a')) > 0 AS flagged
    FROM order_details
    WHERE src = 'labdatadetail' AND propid IS NOT NULL AND trim(propvalue, ' ') <> ''
        AND reportid IN (SELECT reportid FROM labdata WHERE coalesce(deleteflag, 0) = 0)
    GROUP BY ALL
), ranged AS (
    SELECT *, (SELECT max(nullif(trim(propvalue, ' '), '')) FROM order_details r
               WHERE src = 'labdatadetailrefrange' AND r.reportid = m.reportid AND propid = testid) AS rangetext
    FROM measured m
), parsed AS (
    SELECT *, regexp_replace(replace(replace(rangetext, ' ', ''), '#', '?'), '\d{1,8}(\.\d{1,6})?', '#', 'g') AS shape,
        try_cast(regexp_extract_all(replace(rangetext, ' ', ''), '[\d.]+') AS DECIMAL(14, 6)[]) AS bounds,
        CASE WHEN regexp_full_match(valuetext, '-?\d{1,8}(\.\d{1,6})?') THEN valuetext::DECIMAL(14, 6) END AS amount
    FROM ranged
)
SELECT reportid, testid, valuetext, rangetext, CASE
    WHEN amount IS NULL THEN 'not_numeric'
    WHEN shape = '#-#' AND bounds[1] <= bounds[2]
        THEN if(amount < bounds[1], 'low', if(amount > bounds[2], 'high', 'normal'))
    WHEN shape = '<#' THEN if(amount < bounds[1], 'normal', 'high')
    WHEN shape = '>#' THEN if(amount > bounds[1], 'normal', 'low')
    ELSE 'no_range' END AS verdict, flagged
FROM parsed
