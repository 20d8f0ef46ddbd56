-- Transit-item deductions over the cross product of the two selections.
WITH bg AS (
  SELECT b.bank_id, g.bank_group FROM bank b LEFT JOIN bank_group g ON b.bank_group_id = g.bank_group_id),
report AS (
  SELECT s.reference_date, s.data_point_signature, SUM(v.numeric_position) AS sum_numeric_position,
         s.Metrics, s.Base, s.CUD, s.main_category, s.secondary_category, s.CPS, s.RCP, s.RPR, s.MCB,
         v.tab_value, v.x_axis_value, v.y_axis_value, bg.bank_group
  FROM submission s LEFT JOIN bg ON s.bank_id = bg.bank_id
  LEFT JOIN submission_value v ON s.submission_id = v.submission_id
  WHERE s.data_point_signature IS NOT NULL GROUP BY ALL),
t AS (
  SELECT SUM(CASE WHEN bank_group IN ('PBBK', 'PBNB') AND main_category = 'boe_eba_MC:x9394' AND MCB = 'boe_eba_MC:x9390'
    AND tab_value = 'BT.01.01.01' THEN sum_numeric_position END) AS sa,
         COUNT(*) FILTER (WHERE bank_group IN ('PBBK', 'PBNB') AND main_category = 'boe_eba_MC:x9394' AND MCB = 'boe_eba_MC:x9390'
    AND tab_value = 'BT.01.01.01') AS na,
         SUM(CASE WHEN bank_group = 'CTBK' AND main_category IN ('boe_eba_MC:x9394', 'boe_eba_MC:x9039')
    AND (MCB = 'boe_eba_MC:x9390' OR MCB IS NULL) AND tab_value IN ('BT.01.01.01', 'PB.01.01.01') THEN sum_numeric_position END) AS sb,
         COUNT(*) FILTER (WHERE bank_group = 'CTBK' AND main_category IN ('boe_eba_MC:x9394', 'boe_eba_MC:x9039')
    AND (MCB = 'boe_eba_MC:x9390' OR MCB IS NULL) AND tab_value IN ('BT.01.01.01', 'PB.01.01.01')) AS nb
  FROM report WHERE reference_date = '2022-04-01T00:00:00' AND Metrics = 'eba_met:mi357' AND CUD = 'eba_CU:GBP'
    AND RCP IN ('eba_GA:GB', 'boe_eba_GA:x9001') AND Base = 'eba_BA:x7'
    AND CPS IN ('boe_eba_CT:x9001', 'boe_eba_CT:x9163')),
f AS (SELECT (SELECT CAST(factor_value AS DOUBLE) FROM factor WHERE factor_name = 'TRANSITEM_ADD') AS add_f,
         (SELECT CAST(factor_value AS DOUBLE) FROM factor WHERE factor_name = 'TRANSITEM_SUB') AS sub_f)
SELECT CAST(-(1 + add_f) * nb * sa + (sub_f - 1) * na * sb AS DOUBLE) AS total_deductions_value FROM t, f
