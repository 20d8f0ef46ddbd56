-- Accepted filings whose most frequent filer entity differs from the one most often
-- stored for the bank named in the file name (ties: least entity).
WITH ok AS (
  SELECT filing_id, file_path, body FROM filing
  WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.facts') = 'OBJECT'
    AND len(json_keys(CASE WHEN json_valid(body) THEN body END, '$.facts')) > 0),
k AS (SELECT filing_id, file_path, body, json_keys(body, '$.facts') AS keys FROM ok),
e AS (SELECT filing_id, body, unnest(keys) AS fact_key FROM k),
ent AS (
  SELECT filing_id, json_extract_string(body, '$.facts."' || fact_key || '".dimensions.entity') AS entity
  FROM e),
fe AS (
  SELECT filing_id, entity FROM (
    SELECT filing_id, entity, row_number() OVER (PARTITION BY filing_id ORDER BY COUNT(*) DESC, entity) AS rk
    FROM ent WHERE entity IS NOT NULL GROUP BY filing_id, entity) WHERE rk = 1),
stored AS (
  SELECT bank_id, json_extract_string(data_point_signature, '$.entity') AS entity
  FROM submission
  WHERE data_point_signature IS NOT NULL AND json_valid(data_point_signature)
    AND json_type(data_point_signature) = 'OBJECT'),
be AS (
  SELECT bank_id, entity FROM (
    SELECT bank_id, entity, row_number() OVER (PARTITION BY bank_id ORDER BY COUNT(*) DESC, entity) AS rk
    FROM stored WHERE entity IS NOT NULL GROUP BY bank_id, entity) WHERE rk = 1),
named AS (
  SELECT filing_id, file_path, regexp_extract(file_path, '[^/]*$') AS name FROM ok),
banked AS (
  SELECT filing_id, file_path,
         CASE WHEN strpos(name, 'BANK') > 0
                   AND regexp_extract(substr(name, strpos(name, 'BANK') + 4), '^[0-9]+') <> ''
              THEN CAST(regexp_extract(substr(name, strpos(name, 'BANK') + 4), '^[0-9]+') AS INTEGER)
              ELSE 3 END AS bank_id
  FROM named)
SELECT b.filing_id, b.file_path, b.bank_id, fe.entity AS filing_entity, be.entity AS expected_entity
FROM banked b LEFT JOIN fe ON b.filing_id = fe.filing_id LEFT JOIN be ON b.bank_id = be.bank_id
WHERE fe.entity IS NULL OR be.entity IS NULL OR fe.entity <> be.entity
