-- Weekly times that are offered as several different slots.
-- uses: offered_slots
SELECT doctorid, isodow(slotdate)::INT AS weekday, starttime, visittype, count(*) AS days, min(slotdate) AS first_day,
    max(slotdate) AS last_day, max(len(places)) AS most_slots,
    sum(list_sum(places) - list_max(places))::BIGINT AS surplus_places
FROM (
    SELECT doctorid, slotdate, starttime, upper(visittype) AS visittype,
        list(if(totalvisits > 0, totalvisits, 0)) AS places
    FROM offered_slots
    WHERE doctorid IS NOT NULL AND starttime IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
WHERE len(places) > 1
GROUP BY 1, 2, 3, 4
