-- The columns that all but determine a captured field, with the label of each of their codes.
-- uses: captured_values
WITH cells AS (
    SELECT 'patient' AS resource, * FROM (
        SELECT uid AS recordid, COLUMNS(* EXCLUDE (regdate, textconfig, voiceconfig))::TEXT FROM users
    ) UNPIVOT (stored FOR columnname IN (COLUMNS(* EXCLUDE recordid)))
    UNION ALL
    SELECT 'coverage', * FROM (
        SELECT id AS recordid, COLUMNS(*)::TEXT FROM insurancedetail
    ) UNPIVOT (stored FOR columnname IN (COLUMNS(* EXCLUDE recordid)))
    UNION ALL
    SELECT 'appointment', * FROM (
        SELECT encounterid AS recordid, COLUMNS(* EXCLUDE (
            encdate, starttime, endtime, waittime, arrivedtime, timein, timeout, deptime, utctimein, utctimeout
        ))::TEXT
        FROM enc
    ) UNPIVOT (stored FOR columnname IN (COLUMNS(* EXCLUDE recordid)))
), observations AS (
    SELECT resource, jsonpath, columnname, lower(trim(stored, ' ')) AS code, trim(leafvalue, ' ') AS value,
        count(*) OVER (PARTITION BY resource, jsonpath, columnname) AS everything
    FROM captured_values JOIN cells USING (resource, recordid)
    WHERE jsonpath = pattern AND code <> '' AND value <> ''
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY resource, jsonpath, columnname) AS n,
        count(*) OVER (PARTITION BY resource, jsonpath, columnname, value) AS of_value,
        count(*) OVER (PARTITION BY resource, jsonpath, columnname, code, value) AS of_code_and_value
    FROM (FROM observations QUALIFY count(*) OVER (PARTITION BY resource, jsonpath, columnname, code) >= 3)
), codes AS (
    SELECT resource, jsonpath, columnname, code, n, everything, max(of_value) AS of_value,
        first(value ORDER BY of_code_and_value DESC, value) AS label,
        max(of_code_and_value) AS support, count(*) - max(of_code_and_value) AS exceptions
    FROM kept
    GROUP BY resource, jsonpath, columnname, code, n, everything
)
SELECT resource, jsonpath, columnname, code, label, support, exceptions,
    (sum(support) OVER candidate - max(of_value) OVER candidate) / nullif(n - max(of_value) OVER candidate, 0)
        AS strength
FROM codes
WINDOW candidate AS (PARTITION BY resource, jsonpath, columnname)
QUALIFY 2 * n >= everything AND strength >= 0.8
