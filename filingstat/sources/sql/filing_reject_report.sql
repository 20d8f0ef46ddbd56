-- Filings a load cannot use, with the reason.
WITH v AS (
  SELECT filing_id, file_path, json_valid(body) AS is_json,
         json_type(CASE WHEN json_valid(body) THEN body END, '$.facts') AS facts_type,
         body
  FROM filing),
r AS (
  SELECT filing_id, file_path,
         CASE WHEN NOT is_json THEN 'not_json'
              WHEN facts_type IS DISTINCT FROM 'OBJECT' THEN 'no_facts_object'
              WHEN len(json_keys(CASE WHEN facts_type = 'OBJECT' THEN body END, '$.facts')) = 0 THEN 'empty'
         END AS reason
  FROM v)
SELECT filing_id, file_path, reason FROM r WHERE reason IS NOT NULL
