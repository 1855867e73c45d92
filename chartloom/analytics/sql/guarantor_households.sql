-- Everyone connected to each patient through guarantor links.
WITH RECURSIVE stated(a, b) AS (
    SELECT uid, grid FROM users WHERE usertype = 'patient'
    UNION SELECT pid, grid FROM insurancedetail WHERE deleteflag = 0
), links AS (
    SELECT unnest([a, b]) AS here, unnest([b, a]) AS there
    FROM stated
    WHERE a <> 0 AND b <> 0 AND a IN (SELECT uid FROM users) AND b IN (SELECT uid FROM users)
), reached(uid, lower_uid) AS (
    SELECT uid, uid FROM users
    UNION SELECT there, lower_uid FROM reached JOIN links ON here = uid WHERE lower_uid < there
)
SELECT uid AS patientid, householdid, count(*) OVER household AS members,
    count(*) FILTER (usertype = 'patient') OVER household AS patients
FROM users
JOIN (SELECT uid, min(lower_uid) AS householdid FROM reached GROUP BY uid) USING (uid)
WINDOW household AS (PARTITION BY householdid)
QUALIFY usertype = 'patient'
