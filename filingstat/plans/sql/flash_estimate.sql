-- Bank-group totals on the latest reporting date, the last return standing in for banks yet to report.
WITH f AS (
  SELECT submission_id, bank_id, form_id, data_point_signature, left(reference_date, 10) AS period
  FROM submission
  WHERE data_point_signature IS NOT NULL AND regexp_matches(reference_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')),
r AS (
  SELECT *, max(period) OVER (PARTITION BY bank_id, form_id) AS last_period, max(period) OVER () AS latest FROM f),
a AS (
  SELECT r.*, v.tab_value, v.x_axis_value, v.y_axis_value, v.numeric_position AS amount, row_number() OVER (
           PARTITION BY bank_id, form_id, data_point_signature, tab_value, x_axis_value, y_axis_value
           ORDER BY r.submission_id DESC, v.submission_value_id DESC) AS place
  FROM r JOIN submission_value v ON r.submission_id = v.submission_id
  WHERE period = last_period)
SELECT g.bank_group, a.tab_value, a.x_axis_value, a.y_axis_value,
       COALESCE(SUM(amount) FILTER (period = latest), 0.0) AS reported_total,
       COALESCE(SUM(amount) FILTER (period < latest), 0.0) AS carried_total,
       SUM(amount) AS estimate,
       COUNT(DISTINCT a.bank_id) FILTER (period = latest) AS n_reported,
       COUNT(DISTINCT a.bank_id) FILTER (period < latest) AS n_carried
FROM a LEFT JOIN bank b ON a.bank_id = b.bank_id LEFT JOIN bank_group g ON b.bank_group_id = g.bank_group_id
WHERE place = 1 AND amount IS NOT NULL
GROUP BY ALL
