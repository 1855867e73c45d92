-- The ten patients with the most live records of each kind.
WITH owned(kind, patientid, deleteflag) AS (
    SELECT src, patientid, deleteflag FROM chart_entries WHERE src IN ('allergies', 'immunizations', 'problemlist')
    UNION ALL SELECT src, patientid, deleteflag FROM workflow_records WHERE src IN ('referral', 'document')
    UNION ALL
    SELECT src, enc.patientid, c.deleteflag FROM chart_entries c JOIN enc USING (encounterid)
    WHERE src IN ('social', 'familydata', 'surgicalhistory', 'hospitalization', 'gynhistory', 'obhistory')
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, patientid)::INT AS ordinal, patientid,
    count(*) AS records, count(*) OVER (PARTITION BY kind) AS kind_patients,
    (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS kind_records
FROM owned
WHERE patientid <> 0 AND coalesce(deleteflag, 0) = 0
GROUP BY kind, patientid
QUALIFY ordinal <= 10
