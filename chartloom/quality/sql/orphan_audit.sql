-- Child rows by the state of their link to an encounter and to an item.
WITH children AS (
    SELECT 'labdata' AS child, encounterid, itemid FROM labdata
    UNION ALL SELECT 'oldrxmain', encounterid, itemid FROM oldrxmain
    UNION ALL
    SELECT src, encounterid, itemid FROM chart_entries
    WHERE src IN ('social', 'familydata', 'family', 'surgicalhistory', 'hospitalization', 'gynhistory', 'obhistory',
                  'diagnosis')
), links AS (
    SELECT child, 'enc' AS parent, encounterid AS target,
        (SELECT coalesce(deleteflag, 0) FROM enc WHERE enc.encounterid = children.encounterid) AS flag
    FROM children
    UNION ALL
    SELECT child, 'items', itemid, (SELECT coalesce(deleteflag, 0) FROM lookups WHERE src = 'items' AND id = itemid)
    FROM children
    WHERE child NOT IN ('familydata', 'surgicalhistory', 'hospitalization')
)
SELECT child, parent, count(*) AS total_rows, count(*) FILTER (coalesce(target, 0) = 0) AS unset_rows,
    count(*) FILTER (target <> 0 AND flag IS NULL) AS missing_rows,
    count(*) FILTER (target <> 0 AND flag <> 0) AS deleted_rows,
        count(*) FILTER (target <> 0 AND flag = 0) AS linked_rows
FROM links
GROUP BY ALL
