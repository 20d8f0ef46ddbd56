-- Per bank, form and date: facts stored, their total and load times.
WITH vs AS (SELECT submission_id, SUM(numeric_position) AS vsum FROM submission_value GROUP BY submission_id)
SELECT s.bank_id, s.form_id, s.reference_date, COUNT(*) AS n_rows,
       COUNT(DISTINCT s.data_point_signature) AS n_signatures, SUM(vs.vsum) AS total,
       MIN(s.submission_id) AS first_submission_id, MAX(s.submission_id) AS last_submission_id,
       MAX(s."timestamp") AS last_load_time
FROM submission s LEFT JOIN vs ON s.submission_id = vs.submission_id
GROUP BY s.bank_id, s.form_id, s.reference_date
