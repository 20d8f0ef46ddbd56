-- What the arrived filings would add, change or leave out in returns that are stored already.
WITH i AS (
  SELECT * FROM @filing_ingest WHERE data_point_signature IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY bank_id, form_id, reference_date, data_point_signature, tab_value, x_axis_value, y_axis_value
    ORDER BY filing_id DESC, submission_id DESC) = 1),
s AS (
  SELECT s.bank_id, s.form_id, s.reference_date, s.data_point_signature, v.tab_value, v.x_axis_value,
         v.y_axis_value, v.numeric_position
  FROM submission s JOIN submission_value v ON s.submission_id = v.submission_id
  WHERE s.data_point_signature IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY bank_id, form_id, reference_date, data_point_signature, tab_value, x_axis_value, y_axis_value
    ORDER BY s.submission_id DESC, v.submission_value_id DESC) = 1),
returns AS (
  SELECT bank_id, form_id, reference_date FROM i INTERSECT SELECT bank_id, form_id, reference_date FROM s),
u AS (
  SELECT bank_id, form_id, reference_date, data_point_signature, tab_value, x_axis_value, y_axis_value,
         1 AS incoming, numeric_position AS amount FROM i
  UNION ALL
  SELECT bank_id, form_id, reference_date, data_point_signature, tab_value, x_axis_value, y_axis_value,
         0, numeric_position FROM s),
m AS (
  SELECT bank_id, form_id, reference_date, data_point_signature, tab_value, x_axis_value, y_axis_value,
         CASE WHEN MIN(incoming) = 1 THEN 'added' WHEN MAX(incoming) = 0 THEN 'missing' ELSE 'changed' END AS change,
         MAX(amount) FILTER (incoming = 0) AS stored_amount, MAX(amount) FILTER (incoming = 1) AS incoming_amount
  FROM u GROUP BY ALL)
SELECT m.* FROM m
WHERE (change <> 'changed' OR stored_amount IS DISTINCT FROM incoming_amount)
  AND EXISTS (SELECT 1 FROM returns r WHERE r.bank_id IS NOT DISTINCT FROM m.bank_id
              AND r.form_id IS NOT DISTINCT FROM m.form_id AND r.reference_date IS NOT DISTINCT FROM m.reference_date)
