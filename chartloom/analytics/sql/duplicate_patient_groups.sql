-- Patient records connected by agreeing details.
-- uses: people
WITH RECURSIVE records AS (
    SELECT uid, born, lower(trim(ufname, ' ')) AS given, nullif(lower(trim(ulname, ' ')), '') AS surname,
        regexp_replace(umobileno, '\D', '', 'g') AS digits
    FROM people
    WHERE usertype = 'patient' AND coalesce(deleteflag, 0) = 0 AND trim(ufname, ' ') <> '' AND trim(dob, ' ') <> ''
), links AS (
    SELECT a.uid AS here, b.uid AS there
    FROM records a JOIN records b USING (born, given)
    WHERE a.uid <> b.uid
        AND (a.surname = b.surname OR a.digits = b.digits AND length(a.digits) = 10 AND a.digits <> '0000000000')
), reached(here, there) AS (
    SELECT * FROM links
    UNION SELECT reached.here, links.there FROM reached JOIN links ON links.here = reached.there
)
SELECT here AS patientid, min(there) AS groupid, count(*) AS members FROM reached GROUP BY here
