-- Each live encounter in six sections. Merging into an empty object removes null members.
-- uses: encounter_extract
SELECT encounterid, json_merge_patch('{}', to_json({
    'encounterId': encounterid::VARCHAR,
    'patient': {'patientId': patientid::VARCHAR, 'name': name, 'sex': sex, 'age': age},
    'encounter': {
        'date': encdate, 'time': enctime, 'assignedTo': assignedto, 'ticketId': ticketid, 'facilityName': facilityname
    },
    'contact': {'phone': phone},
    'insurance': {'primaryInsurance': primaryinsurance},
    'pharmacy': {'name': pharmacyname},
    'responseSummary': {
        'userFullName': userfullname, 'providerName': providername, 'ticketId': ticketid, 'caller': caller,
        'message': message, 'notes': notes, 'priority': priority, 'assignedTo': assignedto
    }
}))::VARCHAR AS payload
FROM encounter_extract
