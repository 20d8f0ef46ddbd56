-- Stored facts of the greatest reporting date.
SELECT submission_id, data_point_signature, reference_date, bank_id, form_id, country_id, Metrics, CUD
FROM submission WHERE reference_date = (SELECT MAX(reference_date) FROM submission)
