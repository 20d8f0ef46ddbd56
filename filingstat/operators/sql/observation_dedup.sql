-- Distinct observations of the fact/value join with their row counts.
SELECT s.bank_id, s.reference_date, s.data_point_signature, v.numeric_position, v.x_axis_value,
       v.y_axis_value, COUNT(*) AS n_rows
FROM submission s LEFT JOIN submission_value v ON s.submission_id = v.submission_id
GROUP BY ALL
