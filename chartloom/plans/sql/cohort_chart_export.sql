-- Allergies, vaccine doses and problems of the patients booked in the coming week.
-- uses: booked_visits, allergy_extract, immunization_extract, medical_history_extract
SELECT *
FROM (
    SELECT patientid, 'allergy' AS section, ordinal, drug AS label FROM allergy_extract
    UNION ALL SELECT patientid, 'immunization', ordinal, name FROM immunization_extract
    UNION ALL SELECT patientid, 'history', ordinal, problems FROM medical_history_extract
)
JOIN (
    SELECT patientid, min(on_day) AS nextvisit
    FROM booked_visits
    WHERE patientid <> 0 AND on_day BETWEEN '2026-07-02' AND '2026-07-08'
    GROUP BY patientid
) USING (patientid)
