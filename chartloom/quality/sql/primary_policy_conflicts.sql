-- Periods with several primary policies, from the number in force on and before each day on which it can change.
-- uses: read_policies
WITH primaries AS (
    SELECT pid, first_day AS starts, nullif(final_day, DATE '9999-12-31') AS ends FROM read_policies
    WHERE deleteflag = 0 AND pid <> 0 AND seqno = 1 AND first_day <= coalesce(final_day, first_day)
), counted AS (
    SELECT pid, edge, count(*) FILTER (edge BETWEEN starts AND coalesce(ends, edge)) AS policies,
        count(*) FILTER (edge - 1 BETWEEN starts AND coalesce(ends, edge)) AS day_before
    FROM (SELECT DISTINCT pid, unnest([starts, ends + 1]) AS edge FROM primaries)
    JOIN primaries USING (pid)
    GROUP BY pid, edge
)
SELECT pid AS patientid, edge AS first_day, lead(edge) OVER (PARTITION BY pid ORDER BY edge) - 1 AS last_day, policies
FROM counted
WHERE policies <> day_before
QUALIFY policies > 1
