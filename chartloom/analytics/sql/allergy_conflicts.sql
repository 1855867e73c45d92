-- Prescriptions that conflict with an active allergy.
-- uses: live_visits
WITH prescribed AS (
    SELECT oldrxid, patientid, itemid, concat(trim(
        if(trim(medicinename, ' ') <> '', medicinename,
            (SELECT name FROM lookups WHERE src = 'items' AND id = itemid)), ' '
    )) AS drugname
    FROM oldrxmain JOIN live_visits USING (encounterid)
    WHERE patientid <> 0
)
SELECT oldrxid, patientid, drugname, count(*) AS conflicts,
    if(bool_or(a.itemid = rx.itemid AND a.itemid <> 0), 'item', 'name') AS basis
FROM prescribed rx
JOIN chart_entries a USING (patientid)
WHERE a.src = 'allergies' AND lower(trim(a.status, ' ')) IS DISTINCT FROM 'inactive'
    AND (a.itemid = rx.itemid AND a.itemid <> 0 OR lower(trim(a.name, ' ')) = lower(drugname) AND drugname <> '')
GROUP BY ALL
