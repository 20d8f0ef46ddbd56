-- Total per date and signature over distinct observations.
SELECT reference_date, data_point_signature, SUM(numeric_position) AS total
FROM (SELECT DISTINCT s.bank_id, s.reference_date, s.data_point_signature, v.numeric_position,
             v.x_axis_value, v.y_axis_value
      FROM submission s LEFT JOIN submission_value v ON s.submission_id = v.submission_id
      WHERE s.data_point_signature IS NOT NULL)
GROUP BY reference_date, data_point_signature
