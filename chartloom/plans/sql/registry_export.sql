-- For each patient with an active coded problem, how many rows the whole extracts hold.
-- uses: office_visit_extract, medication_extract, lab_report_extract
SELECT patientid,
    (SELECT count(*) FROM office_visit_extract WHERE patientid = registered.patientid) AS visits,
    (SELECT count(*) FROM medication_extract WHERE patientid = registered.patientid) AS prescriptions,
    (SELECT count(*) FROM lab_report_extract WHERE patientid = registered.patientid) AS lab_reports
FROM (
    SELECT DISTINCT patientid FROM chart_entries
    WHERE src = 'problemlist' AND coalesce(deleteflag, 0) = 0 AND coalesce(inactiveflag, 0) = 0
        AND patientid <> 0 AND itemid > 0
) registered
