-- One row of counts per live patient.
-- uses: people, live_visits, booked_visits
WITH entries AS (
    SELECT src, patientid FROM chart_entries WHERE coalesce(deleteflag, 0) = 0
    UNION ALL SELECT src, patientid FROM workflow_records WHERE coalesce(deleteflag, 0) = 0
)
SELECT uid AS patientid, age,
    (SELECT count(*) FROM live_visits WHERE patientid = uid AND state = 'chk') AS visits,
    (SELECT max(real_day) FROM live_visits WHERE patientid = uid AND state = 'chk') AS last_visit,
    (SELECT min(on_day) FROM booked_visits WHERE patientid = uid AND on_day >= '2026-07-01') AS next_visit,
    (SELECT count(*) FROM entries WHERE patientid = uid AND src = 'problemlist') AS problems,
    (SELECT count(*) FROM entries WHERE patientid = uid AND src = 'allergies') AS allergies,
    (SELECT count(*) FROM entries WHERE patientid = uid AND src = 'immunizations') AS immunizations,
    (SELECT count(*) FROM entries WHERE patientid = uid AND src = 'referral') AS referrals,
    (SELECT count(*) FROM entries WHERE patientid = uid AND src = 'document') AS documents,
    (SELECT count(DISTINCT nullif(itemid, 0)) FROM oldrxmain JOIN live_visits USING (encounterid) WHERE patientid = uid)
        AS drugs,
    (SELECT count(*) FROM labdata o JOIN live_visits USING (encounterid)
     WHERE patientid = uid AND coalesce(o.deleteflag, 0) = 0) AS lab_orders
FROM people
WHERE usertype = 'patient' AND coalesce(deleteflag, 0) = 0
