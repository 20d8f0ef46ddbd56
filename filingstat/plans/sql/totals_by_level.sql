-- Totals per form cell for every bank, every bank group and all banks together.
WITH rows AS (
  SELECT s.reference_date, v.tab_value, v.x_axis_value, v.y_axis_value, g.bank_group, s.bank_id, v.numeric_position
  FROM submission s LEFT JOIN submission_value v USING (submission_id)
  LEFT JOIN bank b ON s.bank_id = b.bank_id LEFT JOIN bank_group g ON b.bank_group_id = g.bank_group_id
  WHERE s.data_point_signature IS NOT NULL)
SELECT 'all' AS level, reference_date, tab_value, x_axis_value, y_axis_value, CAST(NULL AS VARCHAR) AS bank_group,
       CAST(NULL AS INTEGER) AS bank_id, SUM(numeric_position) AS total, COUNT(DISTINCT bank_id) AS n_banks FROM rows GROUP BY ALL
UNION ALL
SELECT 'bank_group', reference_date, tab_value, x_axis_value, y_axis_value, bank_group, NULL, SUM(numeric_position), COUNT(DISTINCT bank_id)
FROM rows GROUP BY ALL
UNION ALL
SELECT 'bank', reference_date, tab_value, x_axis_value, y_axis_value, bank_group, bank_id, SUM(numeric_position), 1 FROM rows GROUP BY ALL
