-- Encounters that are not marked deleted, with their day if it is real and their status in matching form.
SELECT *, CASE WHEN year(encdate) >= 2000 THEN encdate::DATE END AS real_day, lower(rtrim(status, ' ')) AS state
FROM enc
WHERE coalesce(deleteflag, 0) = 0
