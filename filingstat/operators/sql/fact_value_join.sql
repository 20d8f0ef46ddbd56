-- Each stored fact with its amount rows.
SELECT s.submission_id, s.bank_id, s.reference_date, s.data_point_signature, v.submission_value_id,
       v.numeric_position, v.tab_value, v.x_axis_value, v.y_axis_value
FROM submission s LEFT JOIN submission_value v ON s.submission_id = v.submission_id
