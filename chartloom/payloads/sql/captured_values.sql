-- Every value in a current capture.
-- uses: sound_values, current_captures
SELECT * FROM sound_values WHERE captureid IN (SELECT captureid FROM current_captures)
