-- Member codes in use per dimension column.
WITH m AS (
  SELECT 'Metrics' AS column_name, Metrics AS member, bank_id, reference_date FROM submission
  UNION ALL SELECT 'Base', Base, bank_id, reference_date FROM submission
  UNION ALL SELECT 'CUD', CUD, bank_id, reference_date FROM submission
  UNION ALL SELECT 'main_category', main_category, bank_id, reference_date FROM submission
  UNION ALL SELECT 'CPS', CPS, bank_id, reference_date FROM submission
  UNION ALL SELECT 'RCP', RCP, bank_id, reference_date FROM submission
  UNION ALL SELECT 'RPR', RPR, bank_id, reference_date FROM submission
  UNION ALL SELECT 'MCB', MCB, bank_id, reference_date FROM submission)
SELECT column_name, member, COUNT(*) AS n_rows, COUNT(DISTINCT bank_id) AS n_banks,
       MIN(reference_date) AS first_date, MAX(reference_date) AS last_date
FROM m GROUP BY column_name, member
