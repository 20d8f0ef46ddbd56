-- Bank-group report rows for sterling lending to UK local authorities.
WITH bg AS (
  SELECT b.bank_id, g.bank_group FROM bank b LEFT JOIN bank_group g ON b.bank_group_id = g.bank_group_id),
report AS (
  SELECT s.reference_date, s.data_point_signature, SUM(v.numeric_position) AS sum_numeric_position,
         s.Metrics, s.Base, s.CUD, s.main_category, s.secondary_category, s.CPS, s.RCP, s.RPR, s.MCB,
         v.tab_value, v.x_axis_value, v.y_axis_value, bg.bank_group
  FROM submission s LEFT JOIN bg ON s.bank_id = bg.bank_id
  LEFT JOIN submission_value v ON s.submission_id = v.submission_id
  WHERE s.data_point_signature IS NOT NULL GROUP BY ALL)
SELECT data_point_signature AS dps, bank_group, sum_numeric_position AS bk_sum, reference_date
FROM report WHERE bank_group IN ('CTBK', 'PBNB', 'PBNS', 'PBBK', 'PBBS') AND CUD = 'eba_CU:GBP' AND CPS = 'eba_CT:x16'
  AND RCP = 'eba_GA:GB' AND Metrics IN ('boe_met:mi9001', 'boe_met:mi8001', 'eba_met:mi357')
  AND Base IN ('boe_eba_BA:x9004', 'eba_BA:x6', 'eba_BA:x17')
  AND main_category IN ('boe_eba_MC:x9329', 'eba_MC:x469', 'boe_eba_MC:x6037')
  AND (MCB IN ('boe_eba_MC:x9055', 'boe_eba_MC:x9344', 'boe_eba_MC:x9035') OR MCB IS NULL)
  AND tab_value IN ('BT.01.01.01', 'BT.02.01.01', 'PB.01.01.01')
