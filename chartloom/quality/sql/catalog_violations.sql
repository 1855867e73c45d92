-- Thirteen catalog rules applied to the current captures.
-- uses: captured_values, current_captures
WITH rules(resource, parent, field, expected, layout, allowed) AS (
    VALUES ('patient', '$', 'birthDate', 'string', '%m/%d/%Y', NULL),
        ('patient', '$', 'selfPay', 'string', NULL, '[01]'),
        ('patient', '$', 'needsTranslator', 'integer', NULL, '[01]'),
        ('patient', '$', 'zip', 'integer', NULL, '\d{1,5}'),
        ('coverage', '$.InsuranceDetail', 'startDate', 'string', '%m/%d/%Y', NULL),
        ('coverage', '$.InsuranceDetail', 'assignBenefits', 'string', NULL, '[YN]'),
        ('coverage', '$.InsuranceDetail', 'encEligibilityStatus', 'string', NULL, '[VUI]'),
        ('coverage', '$.InsuranceDetail', 'copayType', 'string', NULL, '[$%]'),
        ('coverage', '$.InsuranceDetail', 'coPay', 'integer', NULL, '.*'),
        ('appointment', '$.encdata', 'date', 'string', '%Y-%m-%d', NULL),
        ('appointment', '$.encdata', 'arrivedTime', 'string', '%Y-%m-%d', NULL),
        ('appointment', '$.encdata', 'time', 'string', '%H:%M:%S', NULL),
        ('appointment', '$.encdata', 'ClaimReq', 'integer', NULL, '[01]')
), verdicts AS (
    SELECT rules.resource, field, CASE
        WHEN c.recordid IS NULL THEN NULL
        WHEN coalesce(jsontype, 'null') = 'null' THEN 'absent'
        WHEN jsontype <> expected THEN 'wrong_type'
        WHEN trim(leafvalue, ' ') = '' THEN 'blank'
        WHEN NOT regexp_full_match(leafvalue, allowed) OR leafvalue IS DISTINCT FROM CASE layout
            WHEN '%m/%d/%Y' THEN strftime(try_strptime(leafvalue, '%m/%d/%Y'), '%m/%d/%Y')
            WHEN '%Y-%m-%d' THEN strftime(try_strptime(leafvalue, '%Y-%m-%d'), '%Y-%m-%d')
            WHEN '%H:%M:%S' THEN strftime(try_strptime(leafvalue, '%H:%M:%S'), '%H:%M:%S')
            ELSE leafvalue END THEN 'bad_value'
        WHEN leafvalue IN ('01/01/1900', '01/01/1901', '1900-01-01', '1901-01-01') THEN 'sentinel'
        ELSE 'valid' END AS verdict
    FROM rules
    LEFT JOIN current_captures c USING (resource)
    LEFT JOIN captured_values v ON v.resource = c.resource AND v.recordid = c.recordid
        AND jsonpath = parent || '.' || field
)
SELECT resource, field, count(*) FILTER (verdict = 'absent') AS absent,
    count(*) FILTER (verdict = 'wrong_type') AS wrong_type, count(*) FILTER (verdict = 'blank') AS blank,
    count(*) FILTER (verdict = 'bad_value') AS bad_value, count(*) FILTER (verdict = 'sentinel') AS sentinel,
    count(*) FILTER (verdict = 'valid') AS valid
FROM verdicts
GROUP BY ALL
