-- Bank amounts per cell that moved more than 50% since the bank's previous return.
WITH cur AS (
  SELECT MAX(submission_id) AS submission_id FROM submission WHERE data_point_signature IS NOT NULL
  GROUP BY bank_id, form_id, reference_date, data_point_signature),
t AS (
  SELECT s.bank_id, v.tab_value, v.x_axis_value, v.y_axis_value, s.reference_date,
         SUM(v.numeric_position) AS total
  FROM submission s LEFT JOIN submission_value v ON s.submission_id = v.submission_id
  WHERE s.submission_id IN (SELECT submission_id FROM cur)
    AND regexp_full_match(s.reference_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
  GROUP BY ALL),
p AS (
  SELECT *, lag(reference_date) OVER w AS previous_date, lag(total) OVER w AS previous_total
  FROM t WINDOW w AS (PARTITION BY bank_id, tab_value, x_axis_value, y_axis_value ORDER BY reference_date))
SELECT bank_id, tab_value, x_axis_value, y_axis_value, reference_date, previous_date, total, previous_total,
       total / previous_total AS ratio
FROM p
WHERE total IS NOT NULL AND previous_total IS NOT NULL AND previous_total <> 0
  AND abs(total / previous_total - 1) > 0.5
