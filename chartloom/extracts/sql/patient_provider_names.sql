-- Each patient's three providers by name.
WITH mentioned AS (
    SELECT DISTINCT unnest([attendingdoctorid, refprid, rendprid]) AS provider FROM users
), directory AS (
    SELECT provider, coalesce(
        (SELECT printname FROM users WHERE uid = provider),
        (SELECT upper(ulname[:1]) || lower(ulname[2:]) || concat(
                ' ' || list_filter([degreecredentials, suffix], lambda part: trim(part, ' ') <> '')[1],
                ', ', ufname, if(trim(uminitial, ' ') <> '', ', ' || uminitial, ''))
         FROM users WHERE updid = provider ORDER BY uid LIMIT 1)
    ) AS shown
    FROM mentioned
    WHERE provider <> 0
)
SELECT uid AS patientid,
    (SELECT shown FROM directory WHERE provider = attendingdoctorid) AS primarycareprovider,
    concat((SELECT shown FROM directory WHERE provider = refprid)) AS referringprovider,
    concat((SELECT shown FROM directory WHERE provider = rendprid)) AS renderingprovider
FROM users
WHERE usertype = 'patient'
