-- First and last amount of facts loaded more than once.
WITH vt AS (
  SELECT submission_id, SUM(numeric_position) AS numeric_position
  FROM (SELECT DISTINCT ON (submission_value_id) * FROM submission_value) GROUP BY submission_id),
v AS (
  SELECT d.*, vt.numeric_position
  FROM (SELECT DISTINCT bank_id, form_id, reference_date, data_point_signature, submission_id
        FROM submission WHERE data_point_signature IS NOT NULL) d
  LEFT JOIN vt ON d.submission_id = vt.submission_id),
g AS (
  SELECT bank_id, form_id, reference_date, data_point_signature, COUNT(*) AS versions,
         MIN(submission_id) AS first_submission_id, MAX(submission_id) AS last_submission_id,
         arg_min_null(numeric_position, submission_id) AS first_value,
         arg_max_null(numeric_position, submission_id) AS last_value
  FROM v GROUP BY ALL)
SELECT *, first_value IS DISTINCT FROM last_value AS changed FROM g WHERE versions >= 2
