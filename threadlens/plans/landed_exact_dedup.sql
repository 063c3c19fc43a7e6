-- Landed records without exact repeats.
SELECT DISTINCT * FROM landed_records
