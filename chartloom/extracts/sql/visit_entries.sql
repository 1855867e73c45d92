-- Chart entries with the patient and date of their encounter, and the name of their live item.
-- uses: live_lookups
SELECT c.* EXCLUDE (patientid), enc.patientid, enc.encdate, coalesce(enc.deleteflag, 0) = 0 AS visit_is_live,
    (SELECT name FROM live_lookups WHERE src = 'items' AND id = c.itemid) AS item
FROM chart_entries c
JOIN enc USING (encounterid)
WHERE enc.patientid IS NOT NULL
