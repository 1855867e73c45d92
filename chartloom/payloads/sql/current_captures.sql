-- The newest sound capture of each record.
-- uses: judged_captures
SELECT DISTINCT ON (resource, recordid) *
FROM judged_captures
WHERE sound
ORDER BY capturedat DESC NULLS LAST, captureid DESC
