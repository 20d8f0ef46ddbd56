-- Country report rolled up to country groups.
WITH cr AS (
  SELECT s.reference_date, s.data_point_signature, SUM(v.numeric_position) AS sum_numeric_position,
         s.Metrics, s.Base, s.CUD, s.main_category, s.secondary_category, s.CPS, s.RCP, s.RPR, s.MCB,
         v.tab_value, v.x_axis_value, v.y_axis_value, s.country_id
  FROM submission s LEFT JOIN submission_value v ON s.submission_id = v.submission_id
  WHERE s.data_point_signature IS NOT NULL AND s.reference_date = '2021-04-01T00:00:00'
  GROUP BY ALL)
SELECT cr.reference_date, cr.data_point_signature, SUM(cr.sum_numeric_position) AS sum_numeric_position,
       cr.Metrics, cr.Base, cr.CUD, cr.main_category, cr.secondary_category, cr.CPS, cr.RCP, cr.RPR,
       cr.MCB, cr.tab_value, cr.x_axis_value, cr.y_axis_value, g.country_group
FROM cr
LEFT JOIN country c ON cr.country_id = c.country_id
LEFT JOIN country_group g ON c.country_group_id = g.country_group_id
GROUP BY ALL
