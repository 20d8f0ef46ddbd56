WITH amounts AS (
    SELECT DISTINCT v.submission_value_id, submission_id, s.bank_id, v.timestamp_sub AS reporting_period,
           v.tab_value, v.x_axis_value, v.y_axis_value, s."timestamp" AS load_time, v.numeric_position AS amount
    FROM submission_value v JOIN submission s USING (submission_id)
), numbered AS (
    SELECT *, row_number() OVER w AS version, lag(amount) OVER w AS previous_amount
    FROM amounts
    WINDOW w AS (PARTITION BY bank_id, reporting_period, tab_value, x_axis_value, y_axis_value
                 ORDER BY submission_id, submission_value_id)
)
SELECT submission_value_id, submission_id, bank_id, reporting_period, tab_value, x_axis_value, y_axis_value,
       load_time, version, amount, previous_amount,
       version > 1 AND amount IS DISTINCT FROM previous_amount AS revised
FROM numbered
