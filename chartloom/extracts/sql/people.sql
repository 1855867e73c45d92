-- Users with their date of birth read from its text, and their age.
SELECT *, (2026 - year(born) - (strftime(born, '%m%d') > '0701')::INT) || ' Y' AS age
FROM (
    SELECT *,
        CASE WHEN trim(dob, ' ') = '' THEN DATE '1900-01-01'
             WHEN regexp_full_match(dob, ' *(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d) *') AND dob NOT LIKE '%0000%'
             THEN try_strptime(trim(dob, ' '), ['%m/%d/%Y', '%Y-%m-%d'])::DATE END AS born
    FROM users
)
