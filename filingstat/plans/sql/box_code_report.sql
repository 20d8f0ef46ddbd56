-- Box-code flash report on the pinned date.
SELECT s.reference_date, s.data_point_signature, SUM(v.numeric_position) AS sum_numeric_position,
       s.Metrics, s.Base, s.CUD, s.main_category, s.secondary_category, s.CPS, s.RCP, s.RPR, s.MCB,
       v.tab_value, v.x_axis_value, v.y_axis_value
FROM submission s LEFT JOIN submission_value v ON s.submission_id = v.submission_id
WHERE s.data_point_signature IS NOT NULL AND s.reference_date = '2021-04-01T00:00:00'
GROUP BY ALL
