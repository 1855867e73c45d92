-- Captured and extracted list entries, paired one by one: each step takes the best pair whose two sides are free.
-- uses: captured_values, current_captures, surgical_history_extract, patient_insurances
WITH RECURSIVE compared(resource, pattern, names) AS (
    VALUES ('surgical', '$[]', ['surgicalDate', 'surgicalReason']),
        ('patient', '$.insurances[]', ['copays', 'eligibilityStatus', 'endDate', 'ptInsId', 'seqNo'])
), places AS (
    SELECT resource, recordid, jsonpath, unnest(names) AS name
    FROM captured_values JOIN compared USING (resource, pattern)
), elements AS (
    SELECT places.resource, places.recordid AS patientid,
        regexp_extract(places.jsonpath, '[0-9]+')::INT + 1 AS apiposition,
        list(if(sent.jsontype IN ('string', 'integer'), trim(sent.leafvalue, ' '), '') ORDER BY name) AS texts
    FROM places LEFT JOIN captured_values sent ON sent.resource = places.resource AND sent.recordid = places.recordid
        AND sent.jsonpath = places.jsonpath || '.' || name
    GROUP BY ALL
), entries AS (
    SELECT resource, patientid, ordinal, [trim(coalesce(text, ''), ' ') FOR text IN stored] AS texts
    FROM (
        SELECT 'surgical' AS resource, patientid, ordinal, [surgicaldate, surgicalreason] AS stored
        FROM surgical_history_extract
        UNION ALL
        SELECT 'patient', patientid, ordinal, [copays::TEXT, eligibilitystatus, enddate, ptinsid::TEXT, seqno::TEXT]
        FROM patient_insurances
    )
    WHERE (resource, patientid) IN (SELECT (resource, recordid) FROM current_captures)
), scored AS (
    SELECT resource, patientid, apiposition, ordinal, len(names) AS members,
        [names[i] FOR i IN range(1, len(names) + 1) IF elements.texts[i] <> entries.texts[i]] AS differing,
        [i FOR i IN range(1, len(names) + 1) IF elements.texts[i] = entries.texts[i] AND entries.texts[i] <> '']
            AS telling
    FROM elements JOIN entries USING (resource, patientid) JOIN compared USING (resource)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY resource, patientid ORDER BY len(differing), apiposition, ordinal) AS turn
    FROM scored
    WHERE len(differing) = 0 OR (2 * len(differing) <= members AND len(telling) > 0)
), turns(resource, patientid, turn, taken, positions, ordinals) AS (
    SELECT resource, patientid, turn, true, [apiposition], [ordinal] FROM ranked WHERE turn = 1
    UNION ALL
    SELECT resource, patientid, ranked.turn,
        NOT list_contains(positions, apiposition) AND NOT list_contains(ordinals, ordinal) AS is_free,
        if(is_free, positions || [apiposition], positions), if(is_free, ordinals || [ordinal], ordinals)
    FROM turns JOIN ranked USING (resource, patientid)
    WHERE ranked.turn = turns.turn + 1
), pairs AS (
    SELECT resource, patientid, apiposition, ordinal, if(len(differing) = 0, 'equal', 'changed') AS outcome, differing
    FROM turns JOIN ranked USING (resource, patientid, turn)
    WHERE taken
)
SELECT * FROM pairs
UNION ALL
SELECT resource, patientid, apiposition, NULL, 'missing', []
FROM elements ANTI JOIN pairs USING (resource, patientid, apiposition)
UNION ALL
SELECT resource, patientid, NULL, ordinal, 'extra', [] FROM entries ANTI JOIN pairs USING (resource, patientid, ordinal)
