-- Each provider's slots as JSON pages of 100. Merging into an empty object removes null members.
-- uses: slot_extract, people
WITH entries AS (
    SELECT s.doctorid, row_number() OVER (
        PARTITION BY s.doctorid
        ORDER BY slotdate, s.starttime NULLS FIRST, s.visittype, s.endtime NULLS FIRST, totalvisits NULLS FIRST,
            rulefacilityid
    ) - 1 AS place, json_merge_patch('{}', to_json({
        'encounterId': concat('ENC-' || e.encounterid), 'id': concat(e.encounterid), 'patId': concat(e.patientid),
        'patName': patname, 'doctorId': s.doctorid::VARCHAR, 'doctorName': doctorname,
        'facilityId': s.facilityid::VARCHAR, 'facilityName': facilityname,
        'start': slotdate || ' ' || s.starttime, 'end': slotdate || ' ' || s.endtime,
        'visitId': s.visittype, 'visitTypeId': s.visittype, 'reason': concat(e.reason), 'status': concat(e.status),
        'pStatus': concat(e.status), 'resources': coalesce(e.resourceid, s.doctorid)::VARCHAR,
        'POS': coalesce(e.pos, 0)::VARCHAR, 'totalVisit': remaining, 'dob': concat(strftime(born, '%m/%d/%Y')),
        'email': concat(uemail), 'cellphoneNo': concat(umobileno), 'upPhone': concat(upphone),
        'generalNotes': concat(generalnotes), 'encType': concat(enctype),
        'newPt': if(e.encounterid IS NULL, '', if(newpt = 1, 'Y', 'N')), 'deptId': '0',
        'resourceId': s.doctorid::VARCHAR, 'free': (bookedcount = 0)::INT, 'nWeekDay': nweekday, 'size': size,
        'userId': s.doctorid, 'TotalVisits': totalvisits, 'bookedCount': bookedcount, 'slotStatus': slotstatus
    })) AS entry
    FROM slot_extract s
    LEFT JOIN enc e ON e.encounterid = s.encounterid
    LEFT JOIN people ON uid = e.patientid
    WHERE s.doctorid IS NOT NULL
)
SELECT doctorid, (place // 100 + 1)::INT AS page, '[' || string_agg(entry, ',' ORDER BY place) || ']' AS payload
FROM entries
GROUP BY ALL
