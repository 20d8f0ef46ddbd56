-- Incoming facts that load but cannot be reported properly, one row per reason.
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
  SELECT filing_id, position,
         regexp_replace(json_extract_string(fact, '$.value'), '^\s+|\s+$', '', 'g') AS v,
         json_extract_string(fact, '$."cfl:extendedDataPointInfo"[0].table') AS tab,
         json_extract_string(fact, '$.dimensions."period"') AS period,
         json_extract_string(fact, '$.dimensions."concept"') AS concept,
         COALESCE(json_array_length(fact, '$."cfl:extendedDataPointInfo"'), 0) AS n_info
  FROM f)
SELECT filing_id, position, 'bad_value' AS reason FROM t
WHERE v IS NULL OR NOT regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
UNION ALL SELECT filing_id, position, 'no_cell' FROM t WHERE tab IS NULL
UNION ALL SELECT filing_id, position, 'no_period' FROM t WHERE period IS NULL
UNION ALL SELECT filing_id, position, 'no_concept' FROM t WHERE concept IS NULL
UNION ALL SELECT filing_id, position, 'extra_cell_info' FROM t WHERE n_info > 1
