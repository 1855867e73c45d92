-- Fields that differ between the sound captures of one record.
-- uses: sound_values
WITH leaves AS (
    SELECT *, count(DISTINCT captureid) OVER (PARTITION BY resource, recordid) AS captures FROM sound_values
        WHERE is_leaf
), compared AS (
    SELECT resource, recordid, pattern,
        count(DISTINCT captureid) < captures OR count(DISTINCT [jsontype, leafvalue]) > 1 AS differs
    FROM leaves
    WHERE captures > 1
    GROUP BY resource, recordid, pattern, jsonpath, captures
)
SELECT resource, pattern AS jsonpath, count(DISTINCT recordid) AS records,
    count(DISTINCT recordid) FILTER (differs) AS changed, changed / records AS share
FROM compared
GROUP BY resource, pattern
