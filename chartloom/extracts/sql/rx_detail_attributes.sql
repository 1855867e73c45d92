-- Prescriptions' attribute rows as dosing columns.
WITH wanted(attribute, standard_id, words) AS (
    VALUES ('strength', 51, 'strength'), ('take', 52, 'take'), ('route', 47, 'route'), ('frequency', 46, 'frequen'),
        ('duration', 49, 'duration'), ('dispense', 53, 'dispense|quantity'), ('refills', 48, 'refill'),
        ('formulation', 50, 'formulation')
), numbered AS (
    SELECT *, CASE WHEN regexp_full_match(propvalue, ' *\d{1,18} *') THEN propvalue::BIGINT END AS number,
        (SELECT name FROM lookups WHERE src = 'definition' AND id = propid) AS property
    FROM order_details
    WHERE src = 'oldrxdetail' AND oldrxid IS NOT NULL
), fed AS (
    SELECT oldrxid, attribute, number, coalesce(
        (SELECT list_filter([name, descr], lambda text: trim(text, ' ') <> '')[1]
         FROM lookups WHERE src = 'definition' AND id = number),
        propvalue
    ) AS shown
    FROM numbered
    LEFT JOIN wanted ON propid = standard_id OR regexp_matches(lower(property), words)
)
SELECT oldrxid, max(shown) FILTER (attribute = 'strength') AS strength, max(shown) FILTER (attribute = 'take') AS take,
    max(shown) FILTER (attribute = 'route') AS route, max(shown) FILTER (attribute = 'frequency') AS frequency,
    max(shown) FILTER (attribute = 'duration') AS duration, max(shown) FILTER (attribute = 'dispense') AS dispense,
    max(shown) FILTER (attribute = 'refills') AS refills, max(shown) FILTER (attribute = 'formulation') AS formulation,
    max(number) FILTER (attribute = 'formulation') AS formulationid
FROM fed
GROUP BY oldrxid
