-- The captured calls and what is fetched along with them, each answered from the whole extract.
-- uses: judged_captures, patient_extract, coverage_extract, surgical_history_extract, appointment_extract, encounter_extract, medication_extract, lab_report_extract
WITH asked AS (
    SELECT captureid, recordid, unnest(CASE resource
        WHEN 'surgical' THEN ['surgical_history_extract']
        WHEN 'appointment' THEN ['appointment_extract', 'encounter_extract']
        ELSE [resource || '_extract'] END) AS wanted
    FROM judged_captures WHERE recordid IS NOT NULL
    UNION ALL
    SELECT captureid, oldrxid, 'medication_extract'
    FROM judged_captures JOIN oldrxmain ON resource = 'appointment' AND encounterid = recordid
    UNION ALL
    SELECT captureid, reportid, 'lab_report_extract'
    FROM judged_captures JOIN labdata ON resource = 'appointment' AND encounterid = recordid
), answers(wanted, recordid, place, entry) AS (
    SELECT 'patient_extract', patientid, 1, to_json(r) FROM patient_extract r
    UNION ALL SELECT 'coverage_extract', id, 1, to_json(r) FROM coverage_extract r
    UNION ALL SELECT 'surgical_history_extract', patientid, ordinal, to_json(r) FROM surgical_history_extract r
    UNION ALL SELECT 'appointment_extract', encounterid, 1, to_json(r) FROM appointment_extract r
    UNION ALL SELECT 'encounter_extract', encounterid, 1, to_json(r) FROM encounter_extract r
    UNION ALL SELECT 'medication_extract', oldrxid, 1, to_json(r) FROM medication_extract r
    UNION ALL SELECT 'lab_report_extract', reportid, 1, to_json(r) FROM lab_report_extract r
)
SELECT wanted AS resource, recordid, requests, count(entry) AS row_count,
    concat('[', string_agg(json_merge_patch('{}', entry), ',' ORDER BY place), ']') AS reply
FROM (SELECT wanted, recordid, count(*) AS requests FROM asked GROUP BY ALL)
LEFT JOIN answers USING (wanted, recordid)
GROUP BY ALL
