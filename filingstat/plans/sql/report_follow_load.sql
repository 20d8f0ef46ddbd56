-- The bank-group report after a load that replaces stored facts and their amounts.
WITH incoming AS (
  SELECT * FROM @filing_ingest
  QUALIFY row_number() OVER (PARTITION BY bank_id, form_id, reference_date, data_point_signature ORDER BY submission_id DESC) = 1),
kept AS (
  SELECT s.* FROM submission s
  WHERE NOT EXISTS (
    SELECT 1 FROM incoming l
    WHERE l.bank_id IS NOT DISTINCT FROM s.bank_id AND l.form_id IS NOT DISTINCT FROM s.form_id
      AND l.reference_date IS NOT DISTINCT FROM s.reference_date
      AND l.data_point_signature IS NOT DISTINCT FROM s.data_point_signature)),
bg AS (SELECT b.bank_id, g.bank_group FROM bank b LEFT JOIN bank_group g ON b.bank_group_id = g.bank_group_id),
facts AS (
  SELECT s.reference_date, s.data_point_signature, s.Metrics, s.Base, s.CUD, s.main_category, s.secondary_category, s.CPS, s.RCP,
         s.RPR, s.MCB, s.bank_id, v.tab_value, v.x_axis_value, v.y_axis_value, v.numeric_position
  FROM kept s LEFT JOIN submission_value v ON s.submission_id = v.submission_id
  UNION ALL
  SELECT reference_date, data_point_signature, Metrics, Base, CUD, main_category, CAST(NULL AS VARCHAR), CPS, RCP, RPR, MCB, bank_id,
         tab_value, x_axis_value, y_axis_value, numeric_position
  FROM incoming)
SELECT reference_date, data_point_signature, SUM(numeric_position) AS sum_numeric_position, Metrics, Base, CUD, main_category,
       secondary_category, CPS, RCP, RPR, MCB, tab_value, x_axis_value, y_axis_value, bank_group
FROM facts LEFT JOIN bg USING (bank_id)
WHERE data_point_signature IS NOT NULL GROUP BY ALL
