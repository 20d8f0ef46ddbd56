WITH totals AS (
    SELECT g.bank_group, s.reference_date, v.tab_value, v.x_axis_value, v.y_axis_value,
           count(DISTINCT s.bank_id) AS n_banks, sum(v.numeric_position) AS total
    FROM submission s
    JOIN submission_value v USING (submission_id)
    LEFT JOIN bank b ON b.bank_id = s.bank_id
    LEFT JOIN bank_group g ON g.bank_group_id = b.bank_group_id
    WHERE s.data_point_signature IS NOT NULL AND v.numeric_position IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, count(*) FILTER (n_banks < 3) OVER cell AS n_few,
           row_number() OVER (PARTITION BY reference_date, tab_value, x_axis_value, y_axis_value, n_banks < 3
                              ORDER BY n_banks, bank_group NULLS LAST) AS place
    FROM totals
    WINDOW cell AS (PARTITION BY reference_date, tab_value, x_axis_value, y_axis_value)
), judged AS (
    SELECT *, CASE WHEN n_banks < 3 THEN 'few_banks' WHEN n_few = 1 AND place = 1 THEN 'complementary' END AS withheld
    FROM marked
)
SELECT bank_group, reference_date, tab_value, x_axis_value, y_axis_value, n_banks, withheld,
       CASE WHEN withheld IS NULL THEN total END AS total
FROM judged
