-- Stored facts without an amount row.
SELECT s.submission_id, s.bank_id, s.form_id, s.reference_date, s.data_point_signature
FROM submission s
WHERE NOT EXISTS (SELECT 1 FROM submission_value v WHERE v.submission_id = s.submission_id)
