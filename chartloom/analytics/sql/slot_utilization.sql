-- Each provider's weekly capacity and use.
-- uses: loaded_openings
SELECT doctorid, date_trunc('week', slotdate)::DATE AS weekstart, count(*) AS openings, sum(places)::BIGINT AS capacity,
    sum(o.booked)::BIGINT AS booked, count(*) FILTER (o.booked = 0) AS free_openings,
    count(*) FILTER (o.booked > places) AS overbooked_openings,
    sum(least(o.booked, places)) / nullif(sum(places), 0) AS utilization
FROM loaded_openings o
GROUP BY ALL
