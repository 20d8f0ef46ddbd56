-- One row per fact of every accepted filing, numbered in document order.
WITH ok AS (
  SELECT filing_id, body FROM filing
  WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.facts') = 'OBJECT'),
k AS (SELECT filing_id, body, json_keys(body, '$.facts') AS keys FROM ok),
e AS (SELECT filing_id, body, unnest(keys) AS fact_key, generate_subscripts(keys, 1) AS position FROM k)
SELECT filing_id, CAST(position AS INTEGER) AS position, fact_key,
       json_extract_string(body, '$.facts."' || fact_key || '".value') AS value_text
FROM e
