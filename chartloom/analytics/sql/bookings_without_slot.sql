-- Bookings that fit no offered slot, with the cause.
-- uses: offered_slots, booked_visits
SELECT b.encounterid, b.doctorid, b.on_day AS visitdate, CASE
    WHEN count(s.slotdate) = 0 THEN 'no_hours'
    WHEN b.at_time IS NULL THEN 'no_time'
    WHEN count(*) FILTER (s.starttime = b.at_time) = 0 THEN 'off_time'
    ELSE 'other_type' END AS cause
FROM booked_visits b
LEFT JOIN offered_slots s ON s.doctorid = b.doctorid AND s.slotdate = b.on_day
WHERE b.doctorid <> 0 AND b.on_day BETWEEN '2026-04-08' AND '2026-10-08' AND lower(b.of_type) <> 'tel'
GROUP BY b.encounterid, b.doctorid, b.on_day, b.at_time
HAVING count(*) FILTER (s.starttime = b.at_time AND lower(s.visittype) = lower(b.of_type)) = 0
