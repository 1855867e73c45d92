-- Each patient's history lists in their envelopes. Merging into an empty object removes null members.
-- uses: medical_history_extract, social_history_extract, family_history_extract, surgical_history_extract, hospital_history_extract, gyn_history_extract, ob_history_extract
WITH entries(resource, patientid, ordinal, entry) AS (
    SELECT 'medical', patientid, ordinal, json_object('problems', problems, 'isStructured', isstructured)
    FROM medical_history_extract
    UNION ALL
    SELECT 'social', patientid, ordinal, json_object('socialName', socialname, 'socialValue', socialvalue)
    FROM social_history_extract
    UNION ALL
    SELECT 'family', patientid, ordinal, json_object('itemValue', itemvalue) FROM family_history_extract
    UNION ALL
    SELECT 'surgical', patientid, ordinal, json_object('surgicalReason', surgicalreason, 'surgicalDate', surgicaldate)
    FROM surgical_history_extract
    UNION ALL
    SELECT 'hospital', patientid, ordinal, json_object('reason', reason, 'hospDate', hospdate)
    FROM hospital_history_extract
    UNION ALL
    SELECT 'gyn', patientid, ordinal,
        json_object('date', visitdate, 'symptom', symptom, 'notes', notes, 'hxFlag', hxflag, 'denyFlag', denyflag)
    FROM gyn_history_extract
    UNION ALL
    SELECT 'ob', patientid, ordinal, json_object('date', visitdate, 'symptom', symptom, 'notes', notes)
    FROM ob_history_extract
), lists AS (
    SELECT resource, patientid, to_json(list(json_merge_patch('{}', entry) ORDER BY ordinal)) AS listed
    FROM entries
    GROUP BY ALL
)
SELECT resource, patientid, CASE resource
    WHEN 'medical' THEN json_array(json_object('histories', listed))
    WHEN 'social' THEN json_array(json_object('socials', listed))
    WHEN 'family' THEN json_object('familyHistories', listed)
    WHEN 'hospital' THEN json_object('hospitalizations', listed)
    WHEN 'surgical' THEN listed
    ELSE json_array(json_object('patientId', patientid::VARCHAR, resource || 'History', listed))
END::VARCHAR AS payload
FROM lists
