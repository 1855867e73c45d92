-- Each patient's treatment episodes per drug.
-- uses: live_visits
WITH courses AS (
    SELECT patientid, itemid, if(year(startdate) >= 2000, startdate::DATE, real_day) AS starts,
        if(year(stopdate) >= 2000, stopdate::DATE, NULL) AS stops
    FROM oldrxmain JOIN live_visits USING (encounterid)
    WHERE itemid <> 0 AND patientid <> 0 AND starts <= coalesce(stops, starts)
), beginnings AS (
    SELECT DISTINCT patientid, itemid, starts AS episode_start
    FROM courses c
    WHERE NOT EXISTS (
        SELECT 1 FROM courses o
        WHERE o.patientid = c.patientid AND o.itemid = c.itemid AND o.starts < c.starts
            AND (o.stops IS NULL OR c.starts <= o.stops + 30)
    )
)
SELECT c.patientid, c.itemid, row_number() OVER (PARTITION BY c.patientid, c.itemid ORDER BY episode_start)::INT
    AS ordinal,
    episode_start, if(count(stops) = count(*), max(stops), NULL) AS episode_end, count(*) AS prescriptions,
    DATE '2026-07-01' BETWEEN episode_start AND coalesce(episode_end, DATE '2026-07-01') AS ongoing
FROM courses c
ASOF JOIN beginnings b ON b.patientid = c.patientid AND b.itemid = c.itemid AND c.starts >= b.episode_start
GROUP BY c.patientid, c.itemid, episode_start
