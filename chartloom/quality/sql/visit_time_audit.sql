-- Completed visits per facility whose times are lacking or out of order.
-- uses: live_visits
SELECT coalesce(facilityid, 0) AS facilityid, count(*) AS visits,
    count(*) FILTER (arrivedtime <= timein AND timein <= timeout AND timeout <= deptime) AS usable,
    count(*) - count(arrivedtime) AS no_arrivedtime, count(*) - count(timein) AS no_timein,
    count(*) - count(timeout) AS no_timeout, count(*) - count(deptime) AS no_deptime,
    count(*) FILTER (timein < arrivedtime) AS timein_before_arrivedtime,
    count(*) FILTER (timeout < timein) AS timeout_before_timein,
    count(*) FILTER (deptime < timeout) AS deptime_before_timeout
FROM (
    SELECT facilityid, if(year(arrivedtime) >= 2000, arrivedtime, NULL) AS arrivedtime,
        if(year(timein) >= 2000, timein, NULL) AS timein, if(year(timeout) >= 2000, timeout, NULL) AS timeout,
        if(year(deptime) >= 2000, deptime, NULL) AS deptime
    FROM live_visits
    WHERE state = 'chk'
)
GROUP BY 1
