-- The rows that a load reads, stores and sets aside, per source.
WITH owners(tablename, sourcename, owner, deleteflag) AS (
    SELECT 'enc', 'enc', patientid, deleteflag FROM enc
    UNION ALL SELECT 'users', 'users', 1, deleteflag FROM users
    UNION ALL SELECT 'lookups', src, 1, deleteflag FROM lookups
    UNION ALL SELECT 'insurancedetail', 'insurancedetail', pid, deleteflag FROM insurancedetail
    UNION ALL SELECT 'schedule_rules', 'schedule_rules', userid, deleteflag FROM schedule_rules
    UNION ALL SELECT 'labdata', 'labdata', encounterid, deleteflag FROM labdata
    UNION ALL SELECT 'oldrxmain', 'oldrxmain', encounterid, 0 FROM oldrxmain
    UNION ALL SELECT 'assessment_rx_history', 'assessment_rx_history', oldrxid, deleteflag FROM assessment_rx_history
    UNION ALL SELECT 'order_details', src, if(src = 'oldrxdetail', oldrxid, reportid), deleteflag FROM order_details
    UNION ALL
    SELECT 'chart_entries', src, if(src IN ('allergies', 'immunizations', 'problemlist'), patientid, encounterid),
        deleteflag
    FROM chart_entries
    UNION ALL
    SELECT 'workflow_records', src, if(src IN ('referral', 'document'), patientid, encounterid), deleteflag
    FROM workflow_records
)
SELECT tablename, sourcename, count(*) AS rows_read, count(*) FILTER (owner <> 0) AS rows_loaded,
    count(*) FILTER (coalesce(owner, 0) = 0) AS rows_quarantined,
    count(*) FILTER (owner <> 0 AND deleteflag <> 0) AS rows_deleted
FROM owners
GROUP BY ALL
