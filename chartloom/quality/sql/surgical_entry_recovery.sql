-- Per captured patient: the API's surgical entries against those in the tables.
-- uses: current_captures, visit_entries
WITH theirs AS (
    SELECT DISTINCT recordid AS patientid,
        if(json_type(entry.value, '$.surgicalReason') = 'VARCHAR', trim(entry.value ->> '$.surgicalReason', ' '), '')
            AS why,
        if(json_type(entry.value, '$.surgicalDate') = 'VARCHAR', trim(entry.value ->> '$.surgicalDate', ' '), '')
            AS dated
    FROM current_captures, json_each(document) entry
    WHERE resource = 'surgical' AND entry.type = 'OBJECT'
), ours AS (
    SELECT DISTINCT patientid, concat(trim(name, ' ')) AS why, concat(trim(datetext, ' ')) AS dated
    FROM visit_entries
    WHERE src = 'surgicalhistory'
)
SELECT recordid AS patientid,
    (SELECT count(*) FROM theirs WHERE patientid = recordid) AS api_entries,
    (SELECT count(*) FROM (FROM theirs INTERSECT FROM ours) WHERE patientid = recordid) AS recovered,
    (SELECT count(*) FROM (FROM theirs EXCEPT FROM ours) WHERE patientid = recordid) AS lost,
    (SELECT count(*) FROM (FROM ours EXCEPT FROM theirs) WHERE patientid = recordid) AS surplus
FROM current_captures
WHERE resource = 'surgical'
