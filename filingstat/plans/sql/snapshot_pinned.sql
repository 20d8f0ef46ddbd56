-- Stored facts of the pinned date.
SELECT submission_id, data_point_signature, reference_date, bank_id, form_id, country_id, Metrics, CUD
FROM submission WHERE reference_date = '2021-04-01T00:00:00'
