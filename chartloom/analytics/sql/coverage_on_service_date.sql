-- The policy in force on each completed visit's day, against the claim's carrier.
-- uses: live_visits, read_policies
WITH covering AS (
    SELECT v.encounterid, v.claiminsid, p.id, p.insid, row_number() OVER (
        PARTITION BY v.encounterid ORDER BY if(p.seqno >= 1, p.seqno, 9999), p.first_day DESC, p.id
    ) AS place
    FROM live_visits v
    LEFT JOIN read_policies p ON p.pid = v.patientid AND p.pid <> 0 AND p.deleteflag = 0
        AND v.real_day BETWEEN p.first_day AND coalesce(p.final_day, DATE '9999-12-31')
    WHERE v.real_day IS NOT NULL AND v.state = 'chk'
)
SELECT encounterid, count(id) AS policies, max(id) FILTER (place = 1) AS policyid,
    max(c.insid) FILTER (place = 1) AS insid, CASE
        WHEN count(id) = 0 THEN 'uninsured'
        WHEN coalesce(claiminsid, 0) = 0 THEN 'no_claim'
        WHEN bool_or(c.insid = claiminsid AND place = 1) THEN 'agrees'
        WHEN bool_or(c.insid = claiminsid) THEN 'other_policy'
        ELSE 'not_on_file' END AS outcome
FROM covering c
GROUP BY encounterid, claiminsid
