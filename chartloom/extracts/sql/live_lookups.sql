-- Dictionary rows that are not marked deleted.
SELECT * FROM lookups WHERE coalesce(deleteflag, 0) = 0
