-- Visit counts by month, facility and type, with subtotals.
-- uses: live_visits
SELECT (3 - grouping(visitmonth) - grouping(facilityid) - grouping(visittype))::INT AS depth,
    visitmonth, facilityid, visittype, count(*) AS visits, count(DISTINCT nullif(patientid, 0)) AS patients,
    count(*) FILTER (state = 'chk') AS seen, count(*) FILTER (state = 'n/s') AS noshows,
    count(*) FILTER (starts_with(state, 'canc')) AS cancelled, noshows / nullif(seen + noshows, 0) AS noshow_rate
FROM (
    SELECT strftime(real_day, '%Y-%m') AS visitmonth, coalesce(facilityid, 0) AS facilityid,
        upper(trim(concat(visittype), ' ')) AS visittype, patientid, state
    FROM live_visits
    WHERE real_day IS NOT NULL
)
GROUP BY ROLLUP (visitmonth, facilityid, visittype)
HAVING visits > 0
