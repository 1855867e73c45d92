-- Every value in a sound capture, at any depth, with its path, its JSON type and its text.
-- uses: judged_captures
WITH RECURSIVE walk(captureid, resource, recordid, jsonpath, pattern, node) AS (
    SELECT captureid, resource, recordid, '$', '$', document FROM judged_captures WHERE sound
    UNION ALL
    SELECT captureid, resource, recordid,
        jsonpath || if(json_type(node) = 'ARRAY', '[' || child.key || ']', '.' || child.key),
        pattern || if(json_type(node) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM walk, json_each(node) child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT captureid, resource, recordid, jsonpath, pattern,
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE'
            THEN 'number'
        ELSE lower(coalesce(json_type(node), 'NULL')) END AS jsontype,
    jsontype NOT IN ('object', 'array') OR json(node)::VARCHAR IN ('{}', '[]') AS is_leaf,
    CASE WHEN jsontype = 'number' THEN regexp_replace(node ->> '$', '\.0$', '')
         WHEN jsontype IN ('string', 'integer', 'boolean') THEN node ->> '$' END AS leafvalue
FROM walk
