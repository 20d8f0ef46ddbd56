-- The nine named member columns of every incoming fact.
WITH ok AS (
  SELECT filing_id, file_path, body FROM filing
  WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.facts') = 'OBJECT'),
k AS (SELECT filing_id, file_path, body, json_keys(body, '$.facts') AS keys FROM ok),
e AS (SELECT filing_id, file_path, body, unnest(keys) AS fact_key, generate_subscripts(keys, 1) AS position FROM k),
f AS (
  SELECT filing_id, CAST(position AS INTEGER) AS position, regexp_extract(file_path, '[^/]*$') AS name,
         json_extract(body, '$.facts."' || fact_key || '"') AS fact
  FROM e)
SELECT filing_id, position,
       json_extract_string(fact, '$.dimensions."period"') AS reference_date,
       json_extract_string(fact, '$.dimensions."concept"') AS Metrics,
       json_extract_string(fact, '$.dimensions."eba_dim:BAS"') AS Base,
       json_extract_string(fact, '$.dimensions."boe_dim:CUD"') AS CUD,
       json_extract_string(fact, '$.dimensions."eba_dim:MCY"') AS main_category,
       json_extract_string(fact, '$.dimensions."eba_dim:CPS"') AS CPS,
       json_extract_string(fact, '$.dimensions."eba_dim:RCP"') AS RCP,
       CASE WHEN contains(name, 'pb') THEN NULL
            ELSE json_extract_string(fact, '$.dimensions."eba_dim:RPR"') END AS RPR,
       json_extract_string(fact, '$.dimensions."eba_dim:MCB"') AS MCB
FROM f
