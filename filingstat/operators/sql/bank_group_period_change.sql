-- Bank group totals per cell and date with the change from the previous date.
WITH bg AS (SELECT b.bank_id, g.bank_group FROM bank b LEFT JOIN bank_group g ON b.bank_group_id = g.bank_group_id),
t AS (
  SELECT bg.bank_group, v.tab_value, v.x_axis_value, v.y_axis_value, s.reference_date,
         SUM(v.numeric_position) AS total
  FROM submission s LEFT JOIN bg ON s.bank_id = bg.bank_id
  LEFT JOIN submission_value v ON s.submission_id = v.submission_id
  WHERE s.data_point_signature IS NOT NULL
    AND regexp_full_match(s.reference_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
  GROUP BY ALL)
SELECT *, total - previous_total AS change FROM (
  SELECT bank_group, tab_value, x_axis_value, y_axis_value, reference_date, total,
         lag(reference_date) OVER w AS previous_date, lag(total) OVER w AS previous_total
  FROM t WINDOW w AS (PARTITION BY bank_group, tab_value, x_axis_value, y_axis_value ORDER BY reference_date))
