-- Candidate mappings of three patient fields, scored against the API.
-- uses: captured_values
WITH candidates AS (
    SELECT uid, unnest([
        ['ethnicity', 'current', ethnicity],
        ['ethnicity', 'decoded', coalesce(
            MAP {'asku': 'Declined to Specify', 'h': 'Hispanic or Latino', 'nh': 'Not Hispanic or Latino',
                'unk': 'Unknown'}
                [lower(rtrim(ethnicity, ' '))],
            ethnicity)],
        ['address1', 'current', straddress],
        ['address1', 'user_first', coalesce(upaddress, straddress)],
        ['primaryServiceLocation', 'current', coalesce(pmcid, 0)::VARCHAR],
        ['primaryServiceLocation', 'fee_schedule', deffeeschid::VARCHAR],
        ['primaryServiceLocation', 'user_location', primaryservicelocation::VARCHAR],
        ['primaryServiceLocation', 'fallback', coalesce(nullif(pmcid, 0), primaryservicelocation, 0)::VARCHAR]
    ]) AS proposal
    FROM (SELECT * FROM users WHERE usertype = 'patient' UNION ALL BY NAME SELECT NULL::BIGINT AS uid)
), scored AS (
    SELECT proposal[1] AS field, proposal[2] AS candidate, sent.leafvalue,
        coalesce(proposal[3] = sent.leafvalue, false) AS is_right,
        bool_or(is_right AND candidate = 'current') OVER (PARTITION BY uid, field) AS was_right
    FROM candidates
    LEFT JOIN captured_values sent ON sent.resource = 'patient' AND sent.recordid = uid
        AND sent.jsonpath = '$.' || proposal[1]
        AND sent.jsontype = if(proposal[1] = 'primaryServiceLocation', 'integer', 'string')
)
SELECT field, candidate, count(leafvalue) AS compared, count(*) FILTER (is_right) AS matches,
    count(*) FILTER (is_right AND NOT was_right) AS fixes, count(*) FILTER (was_right AND NOT is_right) AS breaks
FROM scored
GROUP BY ALL
