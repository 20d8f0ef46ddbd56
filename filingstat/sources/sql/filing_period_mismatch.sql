-- Incoming facts whose period differs from the YYYY-MM period in the file name.
WITH ok AS (
  SELECT filing_id, file_path, body FROM filing
  WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.facts') = 'OBJECT'),
k AS (SELECT filing_id, file_path, body, json_keys(body, '$.facts') AS keys FROM ok),
e AS (SELECT filing_id, file_path, body, unnest(keys) AS fact_key, generate_subscripts(keys, 1) AS position FROM k),
f AS (
  SELECT filing_id, CAST(position AS INTEGER) AS position, regexp_extract(file_path, '[^/]*$') AS name,
         json_extract(body, '$.facts."' || fact_key || '"') AS fact
  FROM e),
t AS (
  SELECT filing_id, position, regexp_extract(name, '([0-9]{4}-[0-9]{2})', 1) AS name_period,
         left(json_extract_string(fact, '$.dimensions."period"'), 7) AS fact_period
  FROM f)
SELECT filing_id, position, name_period, fact_period FROM t
WHERE name_period <> '' AND (fact_period IS NULL OR fact_period <> name_period)
