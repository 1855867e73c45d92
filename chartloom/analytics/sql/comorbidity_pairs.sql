-- Pairs of problems that patients have together.
WITH has AS (
    SELECT DISTINCT patientid, itemid
    FROM chart_entries
    WHERE src = 'problemlist' AND coalesce(deleteflag, 0) = 0 AND coalesce(inactiveflag, 0) = 0
        AND patientid <> 0 AND itemid > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY itemid) AS sufferers, count(DISTINCT patientid) OVER () AS everyone FROM has
)
SELECT a.itemid AS item_a, b.itemid AS item_b, count(*) AS patients_both, a.sufferers AS patients_a,
    b.sufferers AS patients_b, count(*) * a.everyone / (a.sufferers * b.sufferers) AS lift
FROM counted a
JOIN counted b ON a.patientid = b.patientid AND a.itemid < b.itemid
GROUP BY a.itemid, b.itemid, a.sufferers, b.sufferers, a.everyone
