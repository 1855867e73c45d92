-- Which paths occur in each resource's current captures, in which types and how often.
-- uses: captured_values, current_captures
SELECT *, captures / (SELECT count(*) FROM current_captures c WHERE c.resource = fields.resource) AS share,
    row_number() OVER (PARTITION BY resource, jsonpath ORDER BY occurrences DESC, jsontype) = 1 AS dominant
FROM (
    SELECT resource, pattern AS jsonpath, jsontype, count(*) AS occurrences, count(DISTINCT recordid) AS captures
    FROM captured_values
    WHERE pattern <> '$'
    GROUP BY resource, pattern, jsontype
) fields
