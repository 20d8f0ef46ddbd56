-- Rows of the bank-group report that differ between the median load and all loads.
WITH a AS (SELECT * FROM @bank_group_report_as_of_load),
b AS (SELECT * FROM @bank_group_report),
u AS (SELECT *, 0 AS newer FROM a UNION ALL SELECT *, 1 FROM b),
m AS (
  SELECT * EXCLUDE (sum_numeric_position, newer), MIN(newer) AS least, MAX(newer) AS most,
         MAX(sum_numeric_position) FILTER (newer = 0) AS old_sum, MAX(sum_numeric_position) FILTER (newer = 1) AS new_sum
  FROM u GROUP BY ALL)
SELECT reference_date, data_point_signature,
       CASE WHEN least = 1 THEN 'added' WHEN most = 0 THEN 'removed' ELSE 'changed' END AS change, old_sum, new_sum,
       Metrics, Base, CUD, main_category, secondary_category, CPS, RCP, RPR, MCB,
       tab_value, x_axis_value, y_axis_value, bank_group
FROM m
WHERE least = most OR (old_sum IS NULL) <> (new_sum IS NULL)
   OR abs(old_sum - new_sum) > 1e-9 * greatest(abs(old_sum), abs(new_sum))
