-- Amount and period timestamp of every incoming fact.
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
         json_extract_string(fact, '$.dimensions."period"') AS p
  FROM f)
SELECT filing_id, position,
       CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(v AS DOUBLE) END AS numeric_position,
       CASE WHEN regexp_full_match(p, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(p, '%Y-%m-%dT%H:%M:%S')
            WHEN regexp_full_match(p, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p, '%Y-%m-%d') END AS period_ts
FROM t
