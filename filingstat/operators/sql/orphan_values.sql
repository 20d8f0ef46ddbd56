-- Stored amounts whose fact row is missing.
SELECT v.* FROM submission_value v
WHERE NOT EXISTS (SELECT 1 FROM submission s WHERE s.submission_id = v.submission_id)
