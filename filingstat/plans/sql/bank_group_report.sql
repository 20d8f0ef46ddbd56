-- Bank-group flash report over all dates, with each bank's current group.
WITH bg AS (
  SELECT b.bank_id, g.bank_group FROM bank b LEFT JOIN bank_group g ON b.bank_group_id = g.bank_group_id)
SELECT s.reference_date, s.data_point_signature, SUM(v.numeric_position) AS sum_numeric_position,
       s.Metrics, s.Base, s.CUD, s.main_category, s.secondary_category, s.CPS, s.RCP, s.RPR, s.MCB,
       v.tab_value, v.x_axis_value, v.y_axis_value, bg.bank_group
FROM submission s
LEFT JOIN bg ON s.bank_id = bg.bank_id
LEFT JOIN submission_value v ON s.submission_id = v.submission_id
WHERE s.data_point_signature IS NOT NULL
GROUP BY ALL
