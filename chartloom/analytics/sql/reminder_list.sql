-- Next week's reminders, on the channel each patient allows.
-- uses: booked_visits, patient_preferences
WITH contacts AS (
    SELECT uid, coalesce(nullif(trim(umobileno, ' '), ''), nullif(trim(upphone, ' '), '')) AS number, CASE
        WHEN p.textenabled = '1' AND p.textconfig.appointments = '1' AND trim(umobileno, ' ') <> '' THEN 'text'
        WHEN p.voiceenabled = '1' AND p.voiceconfig.appointments = '1' AND number IS NOT NULL THEN 'voice'
        ELSE 'none' END AS channel
    FROM users u JOIN patient_preferences p ON p.patientid = u.uid
    WHERE coalesce(u.deleteflag, 0) = 0 AND coalesce(u.deceased, 0) = 0 AND coalesce(u.optout, 0) = 0
)
SELECT patientid, on_day AS visitdate, first(encounterid ORDER BY at_time NULLS LAST, encounterid) AS encounterid,
    count(*) AS bookings, channel, if(channel = 'none', NULL, number) AS phone
FROM booked_visits JOIN contacts ON uid = patientid
WHERE on_day BETWEEN '2026-07-02' AND '2026-07-08'
GROUP BY patientid, on_day, channel, number
