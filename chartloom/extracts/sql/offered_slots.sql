-- The distinct slots that the weekly rules offer within the scheduling horizon.
SELECT DISTINCT r.userid AS doctorid, c.midnight::DATE AS slotdate, trim(coalesce(r.visittypeid, ''), ' ') AS visittype,
    strftime(r.starttime, '%H:%M:%S') AS starttime, strftime(r.endtime, '%H:%M:%S') AS endtime,
    r.totalvisits, coalesce(r.facilityid, 0) AS rulefacilityid
FROM schedule_rules r
JOIN generate_series(TIMESTAMP '2026-04-08', TIMESTAMP '2026-10-08', INTERVAL 1 DAY) c(midnight)
    ON isodow(c.midnight) = r.weekday AND c.midnight BETWEEN r.startdate AND coalesce(r.enddate, c.midnight)
WHERE r.deleteflag = 0
