-- The transit formula over the cross product of its selections, on every reporting date.
WITH report AS @bank_group_report,
rows AS (
  SELECT reference_date, sum_numeric_position AS v,
         bank_group IN ('PBBK', 'PBNB') AND main_category = 'boe_eba_MC:x9394' AND MCB = 'boe_eba_MC:x9390'
           AND tab_value = 'BT.01.01.01' AS in_a,
         bank_group = 'CTBK' AND main_category IN ('boe_eba_MC:x9394', 'boe_eba_MC:x9039')
           AND (MCB = 'boe_eba_MC:x9390' OR MCB IS NULL) AND tab_value IN ('BT.01.01.01', 'PB.01.01.01') AS in_b
  FROM report WHERE Metrics = 'eba_met:mi357' AND CUD = 'eba_CU:GBP' AND RCP IN ('eba_GA:GB', 'boe_eba_GA:x9001')
    AND Base = 'eba_BA:x7' AND CPS IN ('boe_eba_CT:x9001', 'boe_eba_CT:x9163')),
sums AS (
  SELECT reference_date, SUM(v) FILTER (WHERE in_a) AS sa, COUNT(*) FILTER (WHERE in_a) AS na,
         SUM(v) FILTER (WHERE in_b) AS sb, COUNT(*) FILTER (WHERE in_b) AS nb
  FROM rows GROUP BY reference_date),
f AS (SELECT (SELECT CAST(factor_value AS DOUBLE) FROM factor WHERE factor_name = 'TRANSITEM_ADD') AS add_f,
         (SELECT CAST(factor_value AS DOUBLE) FROM factor WHERE factor_name = 'TRANSITEM_SUB') AS sub_f),
dates AS (SELECT DISTINCT reference_date FROM submission WHERE reference_date IS NOT NULL)
SELECT reference_date, CAST(-(1 + add_f) * nb * sa + (sub_f - 1) * na * sb AS DOUBLE) AS total_deductions_value
FROM dates LEFT JOIN sums USING (reference_date), f
