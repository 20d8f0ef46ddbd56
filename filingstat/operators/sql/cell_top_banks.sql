-- Three largest banks per cell and date with their share of the cell total.
WITH t AS (
  SELECT s.reference_date, v.tab_value, v.x_axis_value, v.y_axis_value, s.bank_id,
         SUM(v.numeric_position) AS total
  FROM submission s LEFT JOIN submission_value v ON s.submission_id = v.submission_id
  WHERE s.data_point_signature IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY reference_date, tab_value, x_axis_value, y_axis_value
                                    ORDER BY total DESC, bank_id) AS INTEGER) AS bank_rank,
         SUM(total) OVER (PARTITION BY reference_date, tab_value, x_axis_value, y_axis_value) AS cell_total
  FROM t WHERE total IS NOT NULL)
SELECT reference_date, tab_value, x_axis_value, y_axis_value, bank_rank, bank_id, total,
       CASE WHEN cell_total <> 0 THEN total / cell_total END AS share
FROM r WHERE bank_rank <= 3
