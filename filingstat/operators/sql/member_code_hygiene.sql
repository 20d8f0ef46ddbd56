-- Member codes and dates written in a non-standard way.
WITH m AS (
  SELECT submission_id, 'Metrics' AS column_name, Metrics AS value FROM submission
  UNION ALL SELECT submission_id, 'Base', Base FROM submission
  UNION ALL SELECT submission_id, 'CUD', CUD FROM submission
  UNION ALL SELECT submission_id, 'main_category', main_category FROM submission
  UNION ALL SELECT submission_id, 'CPS', CPS FROM submission
  UNION ALL SELECT submission_id, 'RCP', RCP FROM submission
  UNION ALL SELECT submission_id, 'RPR', RPR FROM submission
  UNION ALL SELECT submission_id, 'MCB', MCB FROM submission),
t AS (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS trimmed FROM m WHERE value IS NOT NULL),
spelled AS (SELECT column_name, trimmed, COUNT(*) AS n FROM t GROUP BY ALL),
canon AS (
  SELECT column_name, trimmed,
         first_value(trimmed) OVER (PARTITION BY column_name, lower(trimmed) ORDER BY n DESC, trimmed) AS canonical
  FROM spelled)
SELECT submission_id, column_name, value, 'whitespace' AS issue FROM t WHERE value <> trimmed
UNION ALL
SELECT t.submission_id, t.column_name, t.value, 'case_variant'
FROM t JOIN canon ON t.column_name = canon.column_name AND t.trimmed = canon.trimmed
WHERE t.trimmed <> canon.canonical
UNION ALL
SELECT submission_id, 'reference_date', reference_date, 'date_format' FROM submission
WHERE reference_date IS NOT NULL
  AND NOT regexp_full_match(reference_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
