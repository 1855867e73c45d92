-- Each captured record with its number of captures and its current one.
-- uses: judged_captures, current_captures
SELECT counted.*, captureid, capturedat, payload
FROM (
    SELECT resource, recordid, count(*) AS captures, count(*) FILTER (NOT sound) AS rejected
    FROM judged_captures
    WHERE recordid IS NOT NULL
    GROUP BY ALL
) counted
LEFT JOIN current_captures USING (resource, recordid)
