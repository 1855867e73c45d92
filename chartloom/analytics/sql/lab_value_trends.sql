-- Each patient's numeric results per test, with the change and the mean of the past year.
-- uses: live_visits
WITH readings AS (
    SELECT d.reportid, d.propid AS testid, v.patientid,
        list_filter([o.colldate, o.transdate, v.encdate], lambda moment: year(moment) >= 2000)[1]::DATE AS takenon,
        max(try_cast(d.propvalue AS DECIMAL(14, 6))) AS amount
    FROM order_details d
    JOIN labdata o USING (reportid)
    JOIN live_visits v ON v.encounterid = o.encounterid
    WHERE d.src = 'labdatadetail' AND d.propid IS NOT NULL AND coalesce(o.deleteflag, 0) = 0 AND v.patientid <> 0
        AND regexp_full_match(d.propvalue, ' *-?\d{1,8}(\.\d{1,6})? *')
    GROUP BY 1, 2, 3, 4
)
SELECT reportid, testid, patientid, takenon, amount::DOUBLE AS reading,
    (amount - lag(amount) OVER series)::DOUBLE AS delta, (takenon - lag(takenon) OVER series)::INT AS days_between,
    (sum(amount) OVER past_year)::DOUBLE / count(*) OVER past_year AS year_mean
FROM readings
WHERE takenon IS NOT NULL
WINDOW series AS (PARTITION BY patientid, testid ORDER BY takenon, reportid),
    past_year AS (PARTITION BY patientid, testid ORDER BY takenon RANGE INTERVAL 364 DAYS PRECEDING)
