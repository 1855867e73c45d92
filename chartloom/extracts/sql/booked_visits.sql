-- Encounters that take a place in the schedule.
SELECT *, encdate::DATE AS on_day, strftime(starttime, '%H:%M:%S') AS at_time,
    trim(coalesce(visittype, ''), ' ') AS of_type
FROM enc
WHERE deleteflag = 0 AND NOT starts_with(upper(status), 'CANC')
