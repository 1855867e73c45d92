-- Each patient's contact flags and the valid entry of both lists of reminder settings.
WITH entries AS (
    SELECT uid, 'text' AS channel, unnest(textconfig) AS e, generate_subscripts(textconfig, 1) AS place FROM users
    UNION ALL
    SELECT uid, 'voice', unnest(voiceconfig), generate_subscripts(voiceconfig, 1) FROM users
), chosen AS (
    SELECT uid, channel, {
        'id': e.id::VARCHAR, 'appointments': e.appointments::VARCHAR, 'labs': e.labs::VARCHAR, 'rx': e.rx::VARCHAR,
        'contacttype': concat(e.contacttype), 'timetocall': concat(e.timetocall),
        'datemodified': strftime(e.datemodified, '%Y-%m-%d %H:%M:%S')
    } AS shown
    FROM entries
    WHERE e IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid, channel ORDER BY e.id DESC NULLS LAST, place) = 1
)
SELECT u.uid AS patientid, textenabled::VARCHAR AS textenabled, voiceenabled::VARCHAR AS voiceenabled,
    optout::VARCHAR AS optout, t.shown AS textconfig, v.shown AS voiceconfig
FROM users u
LEFT JOIN chosen t ON t.uid = u.uid AND t.channel = 'text'
LEFT JOIN chosen v ON v.uid = u.uid AND v.channel = 'voice'
WHERE usertype = 'patient'
