-- Each provider's next and third-next available opening per visit type.
-- uses: loaded_openings
SELECT doctorid, visittype, coalesce(len(starts), 0) AS available, starts[1] AS next_start, starts[3] AS third_start,
    (starts[3]::DATE - DATE '2026-07-01')::INT AS wait_days
FROM (
    SELECT doctorid, visittype, list_sort(list(slotdate + starttime::TIME) FILTER (booked < places)) AS starts
    FROM loaded_openings
    WHERE slotdate >= '2026-07-01'
    GROUP BY ALL
)
