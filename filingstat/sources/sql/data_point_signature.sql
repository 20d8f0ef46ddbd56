-- Signature and cell signature of every incoming fact: its non-null dimensions as
-- compact JSON with sorted keys, and the same without the entity.
WITH ok AS (
  SELECT filing_id, file_path, body FROM filing
  WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.facts') = 'OBJECT'),
k AS (SELECT filing_id, file_path, body, json_keys(body, '$.facts') AS keys FROM ok),
e AS (SELECT filing_id, file_path, body, unnest(keys) AS fact_key, generate_subscripts(keys, 1) AS position FROM k),
f AS (
  SELECT filing_id, CAST(position AS INTEGER) AS position, regexp_extract(file_path, '[^/]*$') AS name,
         json_extract(body, '$.facts."' || fact_key || '"') AS fact
  FROM e),
d AS (SELECT filing_id, position, json_extract(fact, '$.dimensions') AS dims FROM f)
SELECT filing_id, position,
       CASE WHEN json_type(dims) = 'OBJECT' THEN '{' || COALESCE((
         SELECT string_agg(to_json(m) || ':' || to_json(json_extract_string(dims, '$."' || m || '"')), ',' ORDER BY m)
         FROM unnest(json_keys(dims)) AS t(m)
         WHERE json_extract_string(dims, '$."' || m || '"') IS NOT NULL), '') || '}' END AS data_point_signature,
       CASE WHEN json_type(dims) = 'OBJECT' THEN '{' || COALESCE((
         SELECT string_agg(to_json(m) || ':' || to_json(json_extract_string(dims, '$."' || m || '"')), ',' ORDER BY m)
         FROM unnest(json_keys(dims)) AS t(m)
         WHERE m <> 'entity' AND json_extract_string(dims, '$."' || m || '"') IS NOT NULL), '') || '}' END AS cell_signature
FROM d
