-- Each patient's unbroken insured periods. A period begins where the day before is not covered.
-- uses: read_policies
WITH periods AS (
    SELECT pid, first_day, final_day FROM read_policies
    WHERE deleteflag = 0 AND pid <> 0 AND first_day <= coalesce(final_day, first_day)
), beginnings AS (
    SELECT DISTINCT pid, first_day AS span_start
    FROM periods p
    WHERE NOT EXISTS (
        SELECT 1 FROM periods o
        WHERE o.pid = p.pid AND o.first_day < p.first_day AND (o.final_day IS NULL OR o.final_day >= p.first_day - 1)
    )
), spans AS (
    SELECT p.pid AS patientid, span_start, if(count(final_day) = count(*), max(final_day), NULL) AS span_end,
        count(*) AS policies
    FROM periods p ASOF JOIN beginnings b ON b.pid = p.pid AND p.first_day >= b.span_start
    GROUP BY ALL
)
SELECT patientid, (row_number() OVER patient)::INT AS ordinal, span_start, span_end, policies,
    (span_start - lag(span_end) OVER patient - 1)::INT AS gap_days
FROM spans
WINDOW patient AS (PARTITION BY patientid ORDER BY span_start)
