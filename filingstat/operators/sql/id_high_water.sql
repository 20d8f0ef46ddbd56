-- Greatest stored ids, all read from submission_value.
SELECT COALESCE(MAX(submission_value_id), 0) AS max_submission_value_id,
       COALESCE(MAX(submission_value_type_id), 0) AS max_submission_value_type_id,
       COALESCE(MAX(submission_id), 0) AS max_submission_id
FROM submission_value
