-- Surgical and hospital entries that occur in several of a patient's encounters.
-- uses: visit_entries
SELECT src, patientid, concat(name) AS reason, concat(datetext) AS datetext, count(*) AS copies,
    count(DISTINCT encounterid) AS encounters, min(encdate::DATE) FILTER (year(encdate) >= 2000) AS first_seen,
    max(encdate::DATE) FILTER (year(encdate) >= 2000) AS last_seen
FROM visit_entries
WHERE src IN ('surgicalhistory', 'hospitalization')
GROUP BY 1, 2, 3, 4
HAVING encounters >= 2
