-- Current version of each fact key with its amount and number of versions.
WITH k AS (
  SELECT bank_id, form_id, reference_date, data_point_signature, MAX(submission_id) AS submission_id,
         COUNT(DISTINCT submission_id) AS versions
  FROM submission WHERE data_point_signature IS NOT NULL GROUP BY ALL),
vt AS (
  SELECT submission_id, SUM(numeric_position) AS numeric_position
  FROM (SELECT DISTINCT ON (submission_value_id) * FROM submission_value) GROUP BY submission_id)
SELECT k.bank_id, k.form_id, k.reference_date, k.data_point_signature, k.submission_id,
       vt.numeric_position, k.versions
FROM k LEFT JOIN vt ON k.submission_id = vt.submission_id
