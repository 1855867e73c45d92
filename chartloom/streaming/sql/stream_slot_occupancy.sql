-- The openings that have a booking.
-- uses: loaded_openings
SELECT doctorid, slotdate, starttime, visittype, places AS capacity, booked AS bookedcount, first_encounterid,
    if(booked < places, 'PARTIAL', 'BOOKED') AS slotstatus
FROM loaded_openings
WHERE booked > 0
