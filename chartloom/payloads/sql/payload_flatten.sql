-- The leaves of the current captures.
-- uses: captured_values
SELECT resource, recordid, jsonpath, jsontype, leafvalue FROM captured_values WHERE is_leaf
