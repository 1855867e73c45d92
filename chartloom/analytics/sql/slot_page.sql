-- Every provider's first hundred slots.
-- uses: offered_slots
SELECT doctorid,
    row_number() OVER (
        PARTITION BY doctorid
        ORDER BY slotdate, starttime NULLS FIRST, visittype, endtime NULLS FIRST, totalvisits NULLS FIRST,
            rulefacilityid
    )::INT AS ordinal,
    slotdate, starttime, visittype, endtime, totalvisits, rulefacilityid AS facilityid,
    count(*) OVER (PARTITION BY doctorid) AS total_slots
FROM offered_slots
WHERE doctorid IS NOT NULL
QUALIFY ordinal <= 100
