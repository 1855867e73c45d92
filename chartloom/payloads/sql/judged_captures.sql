-- Each capture once, with its record and whether it is sound.
WITH parsed AS (
    SELECT DISTINCT captureid, resource, capturedat, payload, if(json_valid(payload), payload, NULL)::JSON AS document,
        CASE resource WHEN 'coverage' THEN policyid WHEN 'appointment' THEN encounterid ELSE patientid END AS recordid
    FROM api_payloads
), with_repeated_names AS (
    SELECT captureid FROM parsed, json_tree(document) node GROUP BY captureid, node.parent, node.key HAVING count(*) > 1
)
SELECT *, coalesce(
    recordid IS NOT NULL AND json_type(document) = if(resource = 'surgical', 'ARRAY', 'OBJECT')
        AND NOT json_exists(document, '$.error') AND captureid NOT IN (SELECT captureid FROM with_repeated_names),
    false
) AS sound
FROM parsed
