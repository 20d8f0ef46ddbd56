-- Violations of each declared constraint of the data model.
SELECT 'pk:submission.submission_id' AS constraint_name,
       COALESCE(SUM(CASE WHEN submission_id IS NULL OR n > 1 THEN n END), 0) AS violations
FROM (SELECT submission_id, COUNT(*) AS n FROM submission GROUP BY submission_id)
UNION ALL
SELECT 'pk:submission_value.submission_value_id',
       COALESCE(SUM(CASE WHEN submission_value_id IS NULL OR n > 1 THEN n END), 0)
FROM (SELECT submission_value_id, COUNT(*) AS n FROM submission_value GROUP BY submission_value_id)
UNION ALL SELECT 'nn:submission.country_id', COUNT(*) FROM submission WHERE country_id IS NULL
UNION ALL SELECT 'nn:submission.form_id', COUNT(*) FROM submission WHERE form_id IS NULL
UNION ALL SELECT 'nn:submission.bank_id', COUNT(*) FROM submission WHERE bank_id IS NULL
UNION ALL SELECT 'nn:submission_value.submission_id', COUNT(*) FROM submission_value WHERE submission_id IS NULL
UNION ALL SELECT 'fk:submission.bank_id', COUNT(*) FROM submission s
  WHERE s.bank_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank b WHERE b.bank_id = s.bank_id)
UNION ALL SELECT 'fk:submission.form_id', COUNT(*) FROM submission s
  WHERE s.form_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM form f WHERE f.form_id = s.form_id)
UNION ALL SELECT 'fk:submission.country_id', COUNT(*) FROM submission s
  WHERE s.country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country c WHERE c.country_id = s.country_id)
UNION ALL SELECT 'fk:submission_value.submission_id', COUNT(*) FROM submission_value v
  WHERE v.submission_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM submission s WHERE s.submission_id = v.submission_id)
UNION ALL SELECT 'fk:bank.bank_group_id', COUNT(*) FROM bank b
  WHERE b.bank_group_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM bank_group g WHERE g.bank_group_id = b.bank_group_id)
UNION ALL SELECT 'fk:country.country_group_id', COUNT(*) FROM country c
  WHERE c.country_group_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM country_group g WHERE g.country_group_id = c.country_group_id)
UNION ALL SELECT 'fk:country_code.country_group_id', COUNT(*) FROM country_code c
  WHERE c.country_group_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM country_group g WHERE g.country_group_id = c.country_group_id)
