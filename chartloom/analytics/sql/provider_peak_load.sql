-- Each provider's daily load, counted minute by minute.
-- uses: booked_visits
WITH occupied AS (
    SELECT doctorid, on_day AS visitdate, encounterid,
        unnest(range(hour(starttime) * 60 + minute(starttime), hour(endtime) * 60 + minute(endtime))) AS at_minute
    FROM booked_visits
    WHERE doctorid <> 0 AND year(encdate) >= 2000
), loads AS (
    SELECT *, count(*) OVER (PARTITION BY doctorid, visitdate, at_minute) AS together FROM occupied
)
SELECT doctorid, visitdate, count(DISTINCT encounterid) AS bookings, max(together) AS peak,
    first(printf('%02d:%02d', at_minute // 60, at_minute % 60) ORDER BY together DESC, at_minute) AS peak_start,
    count(DISTINCT at_minute) AS busy_minutes, count(DISTINCT at_minute) FILTER (together >= 2) AS overlap_minutes
FROM loads
GROUP BY doctorid, visitdate
