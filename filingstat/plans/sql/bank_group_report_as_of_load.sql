-- Bank-group report over facts loaded up to the median distinct load id (lower median).
WITH bg AS (
  SELECT b.bank_id, g.bank_group FROM bank b LEFT JOIN bank_group g ON b.bank_group_id = g.bank_group_id),
ids AS (SELECT DISTINCT submission_id FROM submission WHERE submission_id IS NOT NULL),
ranked AS (SELECT submission_id, row_number() OVER (ORDER BY submission_id) AS rn, COUNT(*) OVER () AS n FROM ids),
m AS (SELECT submission_id AS as_of_id FROM ranked WHERE rn = (n + 1) // 2)
SELECT s.reference_date, s.data_point_signature, SUM(v.numeric_position) AS sum_numeric_position,
       s.Metrics, s.Base, s.CUD, s.main_category, s.secondary_category, s.CPS, s.RCP, s.RPR, s.MCB,
       v.tab_value, v.x_axis_value, v.y_axis_value, bg.bank_group
FROM submission s
LEFT JOIN bg ON s.bank_id = bg.bank_id
LEFT JOIN submission_value v ON s.submission_id = v.submission_id
WHERE s.data_point_signature IS NOT NULL AND s.submission_id <= (SELECT as_of_id FROM m)
GROUP BY ALL
