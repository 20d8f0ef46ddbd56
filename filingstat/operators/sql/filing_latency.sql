-- Days from each standard reporting date to the first and last load per bank and form.
SELECT bank_id, form_id, reference_date, MIN("timestamp") AS first_load_time,
       MAX("timestamp") AS last_load_time, COUNT(*) AS n_rows,
       CAST(date_diff('day', CAST(replace(reference_date, 'T', ' ') AS TIMESTAMP), MIN("timestamp")) AS INTEGER) AS days_to_first_load,
       CAST(date_diff('day', CAST(replace(reference_date, 'T', ' ') AS TIMESTAMP), MAX("timestamp")) AS INTEGER) AS days_to_last_load
FROM submission
WHERE regexp_full_match(reference_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
GROUP BY bank_id, form_id, reference_date
