-- Every filing: accepted when the body is one JSON object whose facts member is an object.
WITH v AS (
  SELECT filing_id, file_path, body,
         json_valid(body) AND COALESCE(json_type(CASE WHEN json_valid(body) THEN body END, '$.facts') = 'OBJECT', FALSE) AS ok
  FROM filing)
SELECT filing_id, file_path, regexp_extract(file_path, '[^/]*$') AS file_name, ok AS accepted,
       CASE WHEN ok THEN CAST(len(json_keys(CASE WHEN ok THEN body END, '$.facts')) AS INTEGER) END AS fact_count
FROM v
