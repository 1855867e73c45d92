-- Slots merged per doctor, day, start time and type, with their capacity and their bookings.
-- uses: offered_slots, booked_visits
SELECT o.*, count(b.encounterid) AS booked, min(b.encounterid) AS first_encounterid
FROM (
    SELECT doctorid, slotdate, starttime, upper(visittype) AS visittype,
        max(if(totalvisits > 0, totalvisits, 0)) AS places
    FROM offered_slots
    WHERE doctorid IS NOT NULL AND starttime IS NOT NULL
    GROUP BY 1, 2, 3, 4
) o
LEFT JOIN booked_visits b
    ON b.doctorid = o.doctorid AND b.on_day = o.slotdate AND b.at_time = o.starttime AND upper(b.of_type) = o.visittype
GROUP BY ALL
