-- One alert per distinct abnormal lab value.
-- uses: live_visits
SELECT DISTINCT d.reportid, d.propid AS testid, upper(trim(d.flag, ' ')) AS flag,
    concat(trim(d.propvalue, ' ')) AS valuetext, v.patientid, if(o.ordphyid <> 0, o.ordphyid, v.doctorid) AS doctorid,
    upper(trim(d.flag, ' ')) IN ('HH', 'LL') AS critical
FROM order_details d
JOIN labdata o USING (reportid)
JOIN live_visits v ON v.encounterid = o.encounterid
WHERE d.src = 'labdatadetail' AND d.propid IS NOT NULL AND coalesce(o.deleteflag, 0) = 0
    AND upper(trim(d.flag, ' ')) IN ('H', 'HH', 'L', 'LL', 'A')
