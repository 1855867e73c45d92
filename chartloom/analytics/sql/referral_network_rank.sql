-- Weighted PageRank of doctors after twenty iterations.
WITH RECURSIVE referrals AS (
    SELECT reffrom, refto FROM workflow_records
    WHERE src = 'referral' AND coalesce(deleteflag, 0) = 0 AND reffrom <> 0 AND refto <> 0 AND reffrom <> refto
), doctors AS (
    SELECT doctorid, (SELECT count(*) FROM referrals WHERE reffrom = doctorid) AS sent,
        (SELECT count(*) FROM referrals WHERE refto = doctorid) AS received, count(*) OVER () AS everyone
    FROM (SELECT reffrom AS doctorid FROM referrals UNION SELECT refto FROM referrals)
), shares AS (
    SELECT a.doctorid AS giver, b.doctorid AS taker, a.everyone,
        if(a.sent = 0, 1 / a.everyone, count(reffrom) / a.sent) AS share
    FROM doctors a
    JOIN doctors b USING (everyone)
    LEFT JOIN referrals ON reffrom = a.doctorid AND refto = b.doctorid
    GROUP BY a.doctorid, b.doctorid, a.everyone, a.sent
), scores(iteration, doctorid, score) AS (
    SELECT 0, doctorid, 1 / everyone FROM doctors
    UNION ALL
    SELECT iteration + 1, taker, 0.15 / everyone + 0.85 * sum(score * share)
    FROM scores JOIN shares ON giver = doctorid
    WHERE iteration < 20
    GROUP BY iteration, taker, everyone
)
SELECT doctorid, sent, received, score FROM doctors JOIN scores USING (doctorid) WHERE iteration = 20
