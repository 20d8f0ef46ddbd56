-- Facts carrying the signature of the least id among rows with a signature.
WITH d AS (SELECT arg_min(data_point_signature, submission_id) AS dps FROM submission
           WHERE data_point_signature IS NOT NULL)
SELECT s.submission_id, s.bank_id, s.reference_date, s.data_point_signature, v.numeric_position,
       v.x_axis_value, v.y_axis_value
FROM submission s LEFT JOIN submission_value v ON s.submission_id = v.submission_id
WHERE s.data_point_signature = (SELECT dps FROM d)
