-- Whether each referral led to a visit while it was valid.
-- uses: live_visits
SELECT r.id AS referralid, count(v.encounterid) AS visits,
    first(v.encounterid ORDER BY v.real_day, v.encounterid) AS first_encounterid,
    (min(v.real_day) - opens)::INT AS days_to_visit,
    if(visits > 0, 'seen', if(closes >= '2026-07-01', 'waiting', 'lapsed')) AS outcome
FROM (
    SELECT *, logdate::DATE AS opens, if(year(refenddate) >= 2000, refenddate::DATE, opens + 90) AS closes
    FROM workflow_records
    WHERE src = 'referral' AND coalesce(deleteflag, 0) = 0 AND patientid <> 0 AND refto <> 0 AND year(logdate) >= 2000
) r
LEFT JOIN live_visits v
    ON v.patientid = r.patientid AND v.doctorid = r.refto AND v.state = 'chk' AND v.real_day BETWEEN opens AND closes
GROUP BY r.id, opens, closes
