-- Each stored fact with bank name, current bank group and form name.
SELECT s.submission_id, s.bank_id, b.bank_name, g.bank_group, s.form_id, f.form AS form_name
FROM submission s
LEFT JOIN bank b ON s.bank_id = b.bank_id
LEFT JOIN bank_group g ON b.bank_group_id = g.bank_group_id
LEFT JOIN form f ON s.form_id = f.form_id
