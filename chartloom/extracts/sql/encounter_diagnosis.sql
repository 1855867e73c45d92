-- Each encounter's first diagnosis with its code and name.
WITH topmost AS (
    SELECT DISTINCT ON (encounterid) encounterid, itemid
    FROM chart_entries
    WHERE src = 'diagnosis' AND encounterid IS NOT NULL
    ORDER BY coalesce(displayindex, 9999), id NULLS FIRST, itemid NULLS FIRST
), aliases AS (
    SELECT DISTINCT ON (folded) lower(rtrim(name, ' ')) AS folded, name, code
    FROM lookups WHERE src = 'mcmp_dxcode' ORDER BY id
), resolved AS (
    SELECT t.encounterid, t.itemid,
        coalesce(
            by_id.code, by_name.code,
            (SELECT arg_max(w.code, w.id) FROM workflow_records w
             WHERE w.src = 'edi_dfr_cptdiagnosismap' AND coalesce(w.deleteflag, 0) = 0 AND trim(w.code, ' ') <> ''
                AND w.encounterid = t.encounterid AND w.itemid = t.itemid),
            if(trim(item.code, ' ') <> '', item.code, '')
        ) AS dxcode,
        coalesce(by_id.name, by_name.name, item.name, '') AS dxnameonly
    FROM topmost t
    LEFT JOIN lookups item ON item.src = 'items' AND item.id = t.itemid
    LEFT JOIN lookups by_id ON by_id.src = 'mcmp_dxcode' AND by_id.id = t.itemid
    LEFT JOIN aliases by_name ON by_name.folded = lower(rtrim(item.name, ' '))
)
SELECT *, if(trim(dxcode, ' ') <> '' AND trim(dxnameonly, ' ') <> '', dxcode || ' ', '') || dxnameonly AS dxname
FROM resolved
