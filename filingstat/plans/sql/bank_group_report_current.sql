-- Bank-group report over the current version of each fact, each id and value id once.
WITH bg AS (
  SELECT b.bank_id, g.bank_group FROM bank b LEFT JOIN bank_group g ON b.bank_group_id = g.bank_group_id),
cur AS (
  SELECT MAX(submission_id) AS submission_id FROM submission
  WHERE data_point_signature IS NOT NULL
  GROUP BY bank_id, form_id, reference_date, data_point_signature),
facts AS (
  SELECT DISTINCT ON (submission_id) * FROM submission WHERE submission_id IN (SELECT submission_id FROM cur)),
vals AS (SELECT DISTINCT ON (submission_value_id) * FROM submission_value)
SELECT s.reference_date, s.data_point_signature, SUM(v.numeric_position) AS sum_numeric_position,
       s.Metrics, s.Base, s.CUD, s.main_category, s.secondary_category, s.CPS, s.RCP, s.RPR, s.MCB,
       v.tab_value, v.x_axis_value, v.y_axis_value, bg.bank_group
FROM facts s
LEFT JOIN bg ON s.bank_id = bg.bank_id
LEFT JOIN vals v ON s.submission_id = v.submission_id
GROUP BY ALL
