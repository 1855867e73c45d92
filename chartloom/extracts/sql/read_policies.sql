-- Policies with their dates, numbers and copay read from text.
WITH texts AS (
    SELECT DISTINCT unnest([startdate, enddate, groupno, subscriberno, copays]) AS stored FROM insurancedetail
), readings AS (
    SELECT stored,
        CASE WHEN trim(stored, ' ') = '' THEN DATE '1900-01-01'
             WHEN regexp_full_match(stored, ' *(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d) *') AND stored NOT LIKE '%0000%'
             THEN try_strptime(trim(stored, ' '), ['%m/%d/%Y', '%Y-%m-%d'])::DATE END AS as_day,
        CASE WHEN regexp_full_match(stored, ' *\d{0,18} *') THEN ('0' || trim(stored, ' '))::BIGINT END AS as_number,
        CASE WHEN regexp_full_match(stored, ' *-?\d{1,8}(\.\d{1,6})? *') THEN stored::DECIMAL(14, 6) END AS as_amount
    FROM texts
)
SELECT p.*,
    (SELECT as_day FROM readings WHERE stored = p.startdate) AS first_day,
    (SELECT as_day FROM readings WHERE stored = p.enddate) AS final_day,
    (SELECT as_number FROM readings WHERE stored = p.groupno) AS group_number,
    (SELECT as_number FROM readings WHERE stored = p.subscriberno) AS subscriber_number,
    (SELECT as_amount FROM readings WHERE stored = p.copays) AS amount,
    (SELECT trunc(round(as_amount, 2))::INT FROM readings WHERE stored = p.copays) AS whole_amount
FROM insurancedetail p
