-- Who prescribed and prepared each prescription, and where it last went.
-- uses: rx_best_history, live_lookups
WITH names AS (
    SELECT uid,
        trim(concat(ulname, if(trim(ufname, ' ') <> '', ', ' || ufname, ''),
                    if(trim(uminitial, ' ') <> '', ' ' || uminitial[:1], '')), ' ') AS signing,
        trim(concat(ulname, if(trim(ufname, ' ') <> '', ',' || ufname, '')), ' ') AS preparing
    FROM users
), last_sent AS (
    SELECT * FROM workflow_records WHERE src = 'rxhub_scriptlog'
    QUALIFY id = max(id) OVER (PARTITION BY encounterid, itemid)
)
SELECT rx.oldrxid,
    coalesce((SELECT signing FROM names WHERE uid = rx.documenteduserid),
        (SELECT signing FROM names WHERE uid = h.doctorid),
             (SELECT signing FROM names WHERE uid = enc.doctorid), '') AS prescriber,
    concat('Zz' || if(trim(rx.preparedby, ' ') <> '', rx.preparedby,
                      (SELECT nullif(preparing, '') FROM names WHERE uid = rx.preparedbyid))) AS preparedby,
    coalesce((SELECT name FROM live_lookups WHERE src = 'pharmacy' AND id = rx.pharmacyid AND trim(name, ' ') <> ''),
             sent.pharmacyname, '') AS pharmacyname,
    concat(sent.rxchannel) AS rxchannel
FROM oldrxmain rx
JOIN rx_best_history h USING (oldrxid)
LEFT JOIN enc ON enc.encounterid = rx.encounterid
LEFT JOIN last_sent sent ON sent.encounterid = rx.encounterid AND sent.itemid = rx.itemid
