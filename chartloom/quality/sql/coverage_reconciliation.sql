-- Each captured policy's fields against the extract's.
-- uses: coverage_extract, current_captures
WITH ours AS (
    SELECT c.id AS policyid, field.key AS field, field.value
    FROM coverage_extract c, json_each(to_json({
        'id': c.id, 'patientId': patientid, 'insuranceId': insuranceid, 'seqNo': seqno, 'groupNo': groupno,
        'coPay': copay, 'copayType': copaytype, 'assignBenefits': assignbenefits,
        'encEligibilityStatus': enceligibilitystatus, 'startDate': startdate, 'endDate': enddate
    })) field
    WHERE field.type <> 'NULL' AND c.id IN (SELECT recordid FROM current_captures WHERE resource = 'coverage')
), theirs AS (
    SELECT recordid AS policyid, field.key AS field, field.value
    FROM current_captures, json_each(document -> '$.InsuranceDetail') field
    WHERE resource = 'coverage' AND json_type(document, '$.InsuranceDetail') = 'OBJECT' AND field.type <> 'NULL'
)
SELECT policyid, field, CASE
    WHEN ours.value IS NULL THEN 'missing'
    WHEN theirs.value IS NULL THEN 'extra'
    WHEN ltrim(json_type(ours.value), 'U') <> ltrim(json_type(theirs.value), 'U') THEN 'type_mismatch'
    WHEN (ours.value ->> '$') <> (theirs.value ->> '$') THEN 'value_mismatch'
    ELSE 'match' END AS outcome
FROM ours
FULL JOIN theirs USING (policyid, field)
