-- The latest social answers after both batches, beside those after the first.
-- uses: visit_entries
WITH ranked AS (
    SELECT *, trim(notes, ' ') AS answer,
        row_number() OVER (ORDER BY encdate NULLS FIRST, encounterid, propid DESC, trim(notes, ' ')) AS recency
    FROM visit_entries
    WHERE src = 'social' AND visit_is_live AND propid IN (83, 91) AND trim(notes, ' ') <> '' AND itemid IS NOT NULL
)
SELECT patientid, itemid, arg_max(encounterid, recency) AS encounterid, arg_max(answer, recency) AS socialvalue,
    arg_max(answer, recency) FILTER (encdate IS NULL OR encdate < '2026-01-01') AS previousvalue,
    if(previousvalue IS NULL, 'insert', if(previousvalue = socialvalue, 'unchanged', 'update')) AS outcome
FROM ranked
GROUP BY patientid, itemid
