-- Each load of each fact key, numbered, with the load that superseded it.
WITH v AS (SELECT DISTINCT bank_id, form_id, reference_date, data_point_signature, submission_id
           FROM submission WHERE data_point_signature IS NOT NULL)
SELECT submission_id, bank_id, form_id, reference_date, data_point_signature,
       CAST(row_number() OVER w AS INTEGER) AS version_number,
       lead(submission_id) OVER w AS superseded_by,
       lead(submission_id) OVER w IS NULL AS is_current
FROM v
WINDOW w AS (PARTITION BY bank_id, form_id, reference_date, data_point_signature ORDER BY submission_id)
