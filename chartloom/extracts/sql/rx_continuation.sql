-- Prescriptions that share an order number, and their visit heading.
SELECT oldrxid, patientid, siblings, coalesce(siblings > 1, false) AS continued,
    strftime(encdate, '%m/%d/%Y ')
        || coalesce(strftime(starttime, '%H:%M:%S'), if(trim(timetext[:8], ' ') <> '', timetext[:8], '00:00:00'))
        || if(siblings > 1, ' (continued..)', '') AS medheading
FROM (
    SELECT *, nullif(count(rxorderno) OVER (PARTITION BY lower(rtrim(rxorderno, ' '))), 0) AS siblings FROM oldrxmain
)
LEFT JOIN enc USING (encounterid)
