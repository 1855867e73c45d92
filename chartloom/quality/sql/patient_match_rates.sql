-- How often ten patient fields agree with the API.
-- uses: current_captures
WITH captured AS (
    SELECT users.*, document
    FROM current_captures JOIN users ON uid = recordid
    WHERE resource = 'patient' AND usertype = 'patient'
), their_policies AS (
    SELECT DISTINCT ON (uid, policy) uid, entry.value ->> '$.ptInsId' AS policy, entry.value AS listed
    FROM captured, json_each(document -> '$.insurances') entry
    WHERE json_type(document, '$.insurances') = 'ARRAY' AND json_type(entry.value, '$.ptInsId') LIKE '%BIGINT'
    ORDER BY try_cast(entry.key AS INT)
), our_policies AS (
    SELECT pid AS uid, id::VARCHAR AS policy, seqno, concat(enddate) AS enddate
    FROM insurancedetail
    WHERE deleteflag = 0 AND pid IN (SELECT uid FROM captured)
), policies AS (
    SELECT * FROM our_policies FULL JOIN their_policies USING (uid, policy)
), pairs(field, ours, theirs) AS (
    SELECT 'firstName', to_json(concat(ufname)), document -> '$.firstName' FROM captured
    UNION ALL SELECT 'lastName', to_json(concat(ulname)), document -> '$.lastName' FROM captured
    UNION ALL SELECT 'gender', to_json(concat(sex)), document -> '$.gender' FROM captured
    UNION ALL SELECT 'city', to_json(city), document -> '$.city' FROM captured
    UNION ALL SELECT 'address1', to_json(coalesce(upaddress, straddress)), document -> '$.address1' FROM captured
    UNION ALL
    SELECT 'zip', to_json(CASE WHEN regexp_full_match(zip, ' *\d{0,18} *') THEN ('0' || trim(zip, ' '))::BIGINT END),
        document -> '$.zip'
    FROM captured
    UNION ALL SELECT 'needsTranslator', to_json(coalesce(btranslator, 0)), document -> '$.needsTranslator' FROM captured
    UNION ALL
    SELECT 'responsibleParty.guarantorId', to_json(grid), document -> '$.responsibleParty.guarantorId' FROM captured
    UNION ALL SELECT 'insurances[].seqNo', to_json(seqno), listed -> '$.seqNo' FROM policies
    UNION ALL SELECT 'insurances[].endDate', to_json(enddate), listed -> '$.endDate' FROM policies
    UNION ALL
    SELECT unnest(['firstName', 'lastName', 'gender', 'city', 'address1', 'zip', 'needsTranslator',
                   'responsibleParty.guarantorId', 'insurances[].seqNo', 'insurances[].endDate']), NULL, NULL
), typed AS (
    SELECT field, nullif(ltrim(json_type(ours), 'U'), 'NULL') AS our_type,
        nullif(ltrim(json_type(theirs), 'U'), 'NULL') AS their_type, (ours ->> '$') = (theirs ->> '$') AS same
    FROM pairs
)
SELECT field, count(*) FILTER (our_type = their_type AND same) AS matches,
    count(*) FILTER (our_type = their_type AND NOT same) AS value_mismatches,
    count(*) FILTER (our_type <> their_type) AS type_mismatches,
    count(their_type) FILTER (our_type IS NULL) AS missing, count(our_type) FILTER (their_type IS NULL) AS extra,
    matches / nullif(count(coalesce(our_type, their_type)), 0) AS match_rate
FROM typed
GROUP BY field
