-- Bank-group report groups whose total over all loads differs from current versions only.
WITH bg AS (
  SELECT b.bank_id, g.bank_group FROM bank b LEFT JOIN bank_group g ON b.bank_group_id = g.bank_group_id),
allr AS (
  SELECT s.reference_date, s.data_point_signature, s.Metrics, s.Base, s.CUD, s.main_category, s.secondary_category,
         s.CPS, s.RCP, s.RPR, s.MCB, v.tab_value, v.x_axis_value, v.y_axis_value, bg.bank_group,
         SUM(v.numeric_position) AS t, 1 AS side
  FROM submission s LEFT JOIN bg ON s.bank_id = bg.bank_id
  LEFT JOIN submission_value v ON s.submission_id = v.submission_id
  WHERE s.data_point_signature IS NOT NULL GROUP BY ALL),
cur_ids AS (
  SELECT MAX(submission_id) AS submission_id FROM submission WHERE data_point_signature IS NOT NULL
  GROUP BY bank_id, form_id, reference_date, data_point_signature),
facts AS (SELECT DISTINCT ON (submission_id) * FROM submission WHERE submission_id IN (SELECT submission_id FROM cur_ids)),
vals AS (SELECT DISTINCT ON (submission_value_id) * FROM submission_value),
curr AS (
  SELECT s.reference_date, s.data_point_signature, s.Metrics, s.Base, s.CUD, s.main_category, s.secondary_category,
         s.CPS, s.RCP, s.RPR, s.MCB, v.tab_value, v.x_axis_value, v.y_axis_value, bg.bank_group,
         SUM(v.numeric_position) AS t, 2 AS side
  FROM facts s LEFT JOIN bg ON s.bank_id = bg.bank_id
  LEFT JOIN vals v ON s.submission_id = v.submission_id GROUP BY ALL),
both_sides AS (
  SELECT reference_date, data_point_signature, Metrics, Base, CUD, main_category, secondary_category, CPS, RCP,
         RPR, MCB, tab_value, x_axis_value, y_axis_value, bank_group,
         SUM(CASE WHEN side = 1 THEN t END) AS all_sum, SUM(CASE WHEN side = 2 THEN t END) AS current_sum
  FROM (SELECT * FROM allr UNION ALL SELECT * FROM curr) GROUP BY ALL)
SELECT reference_date, data_point_signature, all_sum, current_sum, all_sum - current_sum AS excess,
       Metrics, Base, CUD, main_category, secondary_category, CPS, RCP, RPR, MCB, tab_value, x_axis_value,
       y_axis_value, bank_group
FROM both_sides
WHERE (all_sum IS NULL) <> (current_sum IS NULL)
   OR (all_sum IS NOT NULL AND current_sum IS NOT NULL
       AND abs(all_sum - current_sum) > 1e-9 * greatest(abs(all_sum), abs(current_sum)))
