-- Each patient's policies in billing order.
-- uses: read_policies
SELECT p.pid AS patientid, row_number() OVER (PARTITION BY p.pid ORDER BY p.seqno NULLS FIRST, p.id)::INT AS ordinal,
    p.id AS ptinsid, carrier.name, carrier.feeschedid AS feescheduleid,
    concat((SELECT name FROM lookups WHERE src = 'slidingscalesetup' AND id = carrier.feeschedid)) AS feeschedulename,
    p.seqno, if(p.final_day < DATE '2026-07-01', 'I', 'A') AS active, concat(p.enddate) AS enddate,
    p.whole_amount AS copays, concat(rtrim(p.enceligibilitystatus, ' ')) AS eligibilitystatus,
    concat(nullif(p.insorder, 0)) AS insorder, if(p.multiplecopay = 1, '1', '') AS enablemultiplecopay,
    p.subscriber_number AS subscribernumber,
    concat((SELECT ulname || ', ' || ufname FROM users WHERE uid = p.grid)) AS guarantorname
FROM read_policies p
JOIN lookups carrier ON carrier.src = 'insurance' AND carrier.id = p.insid
WHERE p.deleteflag = 0 AND p.pid IN (SELECT uid FROM users WHERE usertype = 'patient')
