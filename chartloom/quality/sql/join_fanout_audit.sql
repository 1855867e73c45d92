-- Keys of five lookups that have a left row and several right rows.
WITH names AS (SELECT src, lower(rtrim(name, ' ')) AS keytext FROM lookups),
relatives AS (SELECT src, encounterid || '|' || lower(rtrim(name, ' ')) AS keytext FROM chart_entries),
tests AS (SELECT src, reportid || '|' || propid AS keytext FROM order_details),
lefts(link, keytext) AS (
    SELECT 'provider_updid', attendingdoctorid::VARCHAR FROM users
    UNION ALL SELECT 'referral_status', lower(rtrim(status, ' ')) FROM workflow_records WHERE src = 'referral'
    UNION ALL SELECT 'diagnosis_name', keytext FROM names WHERE src = 'items'
    UNION ALL SELECT 'family_member', keytext FROM relatives WHERE src = 'familydata'
    UNION ALL SELECT 'lab_range', keytext FROM tests WHERE src = 'labdatadetail'
), rights(link, keytext) AS (
    SELECT 'provider_updid', updid::VARCHAR FROM users
    UNION ALL SELECT 'referral_status', keytext FROM names WHERE src = 'referralstatus'
    UNION ALL SELECT 'diagnosis_name', keytext FROM names WHERE src = 'mcmp_dxcode'
    UNION ALL SELECT 'family_member', keytext FROM relatives WHERE src = 'family'
    UNION ALL SELECT 'lab_range', keytext FROM tests WHERE src = 'labdatadetailrefrange'
)
SELECT *, left_rows * right_rows AS result_rows
FROM (SELECT link, keytext, count(*) AS left_rows FROM lefts GROUP BY ALL)
JOIN (SELECT link, keytext, count(*) AS right_rows FROM rights GROUP BY ALL) USING (link, keytext)
WHERE right_rows >= 2
