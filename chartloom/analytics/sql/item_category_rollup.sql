-- Each item's chain to the top and the uses beneath it.
WITH RECURSIVE uses AS (
    SELECT itemid FROM oldrxmain
    UNION ALL SELECT itemid FROM labdata WHERE coalesce(deleteflag, 0) = 0
    UNION ALL SELECT itemid FROM chart_entries WHERE coalesce(deleteflag, 0) = 0
), items AS (
    SELECT id, nullif(parentid, 0) AS above, (SELECT count(*) FROM uses WHERE itemid = id) AS direct_uses
    FROM lookups
    WHERE src = 'items'
), descent(id, chain, topid, depth) AS (
    SELECT id, if(above IS NULL, 'rooted', 'broken'), id, 0
    FROM items WHERE above IS NULL OR above NOT IN (SELECT id FROM items)
    UNION ALL SELECT items.id, chain, topid, depth + 1 FROM descent JOIN items ON items.above = descent.id
), ascent(id, direct_uses, ancestor) AS (
    SELECT id, direct_uses, id FROM items
    UNION SELECT ascent.id, ascent.direct_uses, items.above FROM ascent JOIN items ON items.id = ancestor
)
SELECT id AS itemid, coalesce(chain, 'loop') AS chain, topid, depth, direct_uses,
    (SELECT sum(ascent.direct_uses) FROM ascent WHERE ancestor = items.id)::BIGINT AS total_uses
FROM items
LEFT JOIN descent USING (id)
