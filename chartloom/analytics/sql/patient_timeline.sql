-- Each patient's events in order.
-- uses: live_visits
WITH happenings(patientid, kind, recordid, happened) AS (
    SELECT patientid, 'visit', encounterid, encdate FROM live_visits WHERE state = 'chk'
    UNION ALL
    SELECT patientid, 'lab', reportid, if(year(transdate) >= 2000, transdate, encdate)
    FROM labdata o JOIN live_visits USING (encounterid) WHERE coalesce(o.deleteflag, 0) = 0
    UNION ALL
    SELECT patientid, 'rx', oldrxid, if(year(startdate) >= 2000, startdate, encdate)
    FROM oldrxmain JOIN live_visits USING (encounterid)
    UNION ALL
    SELECT patientid, src, id, logdate FROM workflow_records
    WHERE src IN ('referral', 'document') AND coalesce(deleteflag, 0) = 0
)
SELECT patientid, (row_number() OVER patient)::INT AS ordinal, kind, recordid, happened::DATE AS eventdate,
    (happened::DATE - lag(happened::DATE) OVER patient)::INT AS days_since_previous
FROM happenings
WHERE patientid <> 0 AND year(happened) >= 2000
WINDOW patient AS (PARTITION BY patientid ORDER BY happened::DATE, kind, recordid)
