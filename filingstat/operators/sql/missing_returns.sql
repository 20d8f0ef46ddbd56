-- Reporting dates a bank skipped between its first and last return on a form.
WITH dated AS (
  SELECT DISTINCT bank_id, form_id, reference_date FROM submission
  WHERE regexp_full_match(reference_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')),
d AS (SELECT DISTINCT reference_date FROM dated),
spans AS (SELECT bank_id, form_id, MIN(reference_date) AS f, MAX(reference_date) AS l FROM dated GROUP BY ALL)
SELECT spans.bank_id, spans.form_id, d.reference_date
FROM spans JOIN d ON d.reference_date > spans.f AND d.reference_date < spans.l
WHERE NOT EXISTS (SELECT 1 FROM dated x WHERE x.bank_id = spans.bank_id AND x.form_id = spans.form_id
                  AND x.reference_date = d.reference_date)
