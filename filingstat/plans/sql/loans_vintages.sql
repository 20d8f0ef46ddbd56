-- For every month, the latest version known by then of each fact, and its selected amounts.
WITH months AS (
  SELECT DISTINCT last_day("timestamp") AS known_at FROM submission WHERE "timestamp" IS NOT NULL),
known AS (
  SELECT m.known_at, s.* FROM months m JOIN submission s ON s."timestamp" IS NULL OR last_day(s."timestamp") <= m.known_at
  WHERE s.data_point_signature IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.known_at, bank_id, form_id, reference_date, data_point_signature
                             ORDER BY submission_id DESC) = 1),
amounts AS (SELECT DISTINCT submission_id, submission_value_id, numeric_position, tab_value FROM submission_value)
SELECT k.known_at, g.bank_group, k.reference_date, SUM(a.numeric_position) AS total, COUNT(DISTINCT k.bank_id) AS n_banks
FROM known k JOIN amounts a USING (submission_id) JOIN bank b USING (bank_id) JOIN bank_group g ON b.bank_group_id = g.bank_group_id
WHERE g.bank_group IN ('CTBK', 'PBNB', 'PBNS', 'PBBK', 'PBBS') AND CUD = 'eba_CU:GBP' AND CPS = 'eba_CT:x16'
  AND RCP = 'eba_GA:GB' AND Metrics IN ('boe_met:mi9001', 'boe_met:mi8001', 'eba_met:mi357')
  AND Base IN ('boe_eba_BA:x9004', 'eba_BA:x6', 'eba_BA:x17')
  AND main_category IN ('boe_eba_MC:x9329', 'eba_MC:x469', 'boe_eba_MC:x6037')
  AND (MCB IN ('boe_eba_MC:x9055', 'boe_eba_MC:x9344', 'boe_eba_MC:x9035') OR MCB IS NULL)
  AND a.tab_value IN ('BT.01.01.01', 'BT.02.01.01', 'PB.01.01.01')
GROUP BY ALL
