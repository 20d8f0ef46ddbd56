-- Stored facts whose copied bank group differs from the bank's current group.
WITH cur AS (SELECT b.bank_id, g.bank_group FROM bank b LEFT JOIN bank_group g ON b.bank_group_id = g.bank_group_id)
SELECT s.submission_id, s.bank_id, s.bank_group AS stored_group, cur.bank_group AS current_group
FROM submission s LEFT JOIN cur ON s.bank_id = cur.bank_id
WHERE s.bank_group IS NOT NULL AND (cur.bank_group IS NULL OR s.bank_group <> cur.bank_group)
