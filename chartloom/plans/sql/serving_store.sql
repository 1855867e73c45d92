-- All rows of the database by source and by the month of their encounter.
WITH stored AS (
    SELECT 'enc' AS tablename, NULL AS src, encounterid FROM enc
    UNION ALL SELECT 'users', NULL, NULL FROM users
    UNION ALL SELECT 'insurancedetail', NULL, NULL FROM insurancedetail
    UNION ALL SELECT 'schedule_rules', NULL, NULL FROM schedule_rules
    UNION ALL SELECT 'labdata', NULL, encounterid FROM labdata
    UNION ALL SELECT 'oldrxmain', NULL, encounterid FROM oldrxmain
    UNION ALL SELECT 'assessment_rx_history', NULL, encounterid FROM assessment_rx_history
    UNION ALL SELECT 'order_details', src, encounterid FROM order_details
    UNION ALL SELECT 'chart_entries', src, encounterid FROM chart_entries
    UNION ALL SELECT 'workflow_records', src, encounterid FROM workflow_records
    UNION ALL SELECT 'lookups', src, NULL FROM lookups
)
SELECT tablename, coalesce(src, tablename) AS sourcename,
    CASE WHEN enc.encounterid IS NULL THEN 'none' WHEN year(encdate) >= 2000 THEN strftime(encdate, '%Y-%m')
         ELSE 'undated' END AS visitmonth,
    count(*) AS row_count, count(DISTINCT enc.encounterid) AS encounters,
    count(DISTINCT nullif(patientid, 0)) AS patients
FROM stored LEFT JOIN enc ON stored.encounterid = enc.encounterid
GROUP BY ALL
