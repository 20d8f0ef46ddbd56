-- The bank-group report over the stored facts and those of all arrived filings.
WITH r AS (
  SELECT s.bank_id, s.reference_date, s.data_point_signature, s.Metrics, s.Base, s.CUD, s.main_category,
         s.secondary_category, s.CPS, s.RCP, s.RPR, s.MCB, v.tab_value, v.x_axis_value, v.y_axis_value,
         v.numeric_position
  FROM submission s LEFT JOIN submission_value v ON s.submission_id = v.submission_id
  UNION ALL
  SELECT bank_id, reference_date, data_point_signature, Metrics, Base, CUD, main_category,
         NULL, CPS, RCP, RPR, MCB, tab_value, x_axis_value, y_axis_value, numeric_position
  FROM @filing_ingest)
SELECT reference_date, data_point_signature, SUM(numeric_position) AS sum_numeric_position,
       Metrics, Base, CUD, main_category, secondary_category, CPS, RCP, RPR, MCB,
       tab_value, x_axis_value, y_axis_value, g.bank_group
FROM r LEFT JOIN bank b ON r.bank_id = b.bank_id LEFT JOIN bank_group g ON b.bank_group_id = g.bank_group_id
WHERE data_point_signature IS NOT NULL
GROUP BY ALL
