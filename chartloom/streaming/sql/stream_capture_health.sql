-- Sound and broken captures per resource and six hours.
-- uses: judged_captures
SELECT resource, time_bucket(INTERVAL 6 HOURS, capturedat) AS period_start, count(*) AS captures,
    count(*) FILTER (c.sound) AS sound, count(*) FILTER (NOT c.sound) AS broken,
    sum(strlen(concat(payload)))::BIGINT AS payload_bytes
FROM judged_captures c
WHERE capturedat IS NOT NULL
GROUP BY 1, 2
