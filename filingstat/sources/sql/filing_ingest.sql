-- The rows a load of every accepted filing appends: ids after the stored maxima in
-- file path, filing id and fact order, members, signature, cell, amount and lookups.
WITH hw AS (
  SELECT COALESCE(MAX(submission_id), 0) AS m1, COALESCE(MAX(submission_value_id), 0) AS m2,
         COALESCE(MAX(submission_value_type_id), 0) AS m3
  FROM submission_value),
ok AS (
  SELECT filing_id, file_path, body FROM filing
  WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.facts') = 'OBJECT'),
k AS (SELECT filing_id, file_path, body, json_keys(body, '$.facts') AS keys FROM ok),
e AS (SELECT filing_id, file_path, body, unnest(keys) AS fact_key, generate_subscripts(keys, 1) AS position FROM k),
f AS (
  SELECT filing_id, file_path, position, regexp_extract(file_path, '[^/]*$') AS name,
         json_extract(body, '$.facts."' || fact_key || '"') AS fact
  FROM e),
n AS (
  SELECT *, row_number() OVER (ORDER BY file_path, filing_id, position) AS rn,
         json_extract(fact, '$.dimensions') AS dims,
         CASE WHEN contains(name, 'pb') THEN 2 WHEN contains(name, 'bt') THEN 3 ELSE 1 END AS form_id,
         CASE WHEN strpos(name, 'BANK') > 0
                   AND regexp_extract(substr(name, strpos(name, 'BANK') + 4), '^[0-9]+') <> ''
              THEN CAST(regexp_extract(substr(name, strpos(name, 'BANK') + 4), '^[0-9]+') AS INTEGER)
              ELSE 3 END AS bank_id,
         regexp_replace(json_extract_string(fact, '$.value'), '^\s+|\s+$', '', 'g') AS v
  FROM f)
SELECT hw.m1 + n.rn AS submission_id, hw.m2 + n.rn AS submission_value_id,
       hw.m3 + n.rn AS submission_value_type_id, n.filing_id, n.bank_id, b.bank_name, g.bank_group,
       n.form_id, fm.form AS form_name,
       json_extract_string(dims, '$."period"') AS reference_date,
       CASE WHEN json_type(dims) = 'OBJECT' THEN '{' || COALESCE((
         SELECT string_agg(to_json(m) || ':' || to_json(json_extract_string(dims, '$."' || m || '"')), ',' ORDER BY m)
         FROM unnest(json_keys(dims)) AS t(m)
         WHERE json_extract_string(dims, '$."' || m || '"') IS NOT NULL), '') || '}' END AS data_point_signature,
       json_extract_string(dims, '$."concept"') AS Metrics,
       json_extract_string(dims, '$."eba_dim:BAS"') AS Base,
       json_extract_string(dims, '$."boe_dim:CUD"') AS CUD,
       json_extract_string(dims, '$."eba_dim:MCY"') AS main_category,
       json_extract_string(dims, '$."eba_dim:CPS"') AS CPS,
       json_extract_string(dims, '$."eba_dim:RCP"') AS RCP,
       CASE WHEN n.form_id = 2 THEN NULL ELSE json_extract_string(dims, '$."eba_dim:RPR"') END AS RPR,
       json_extract_string(dims, '$."eba_dim:MCB"') AS MCB,
       right(json_extract_string(fact, '$."cfl:extendedDataPointInfo"[0].table'), 11) AS tab_value,
       json_extract_string(fact, '$."cfl:extendedDataPointInfo"[0].x') AS x_axis_value,
       json_extract_string(fact, '$."cfl:extendedDataPointInfo"[0].y') AS y_axis_value,
       CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(v AS DOUBLE) END AS numeric_position,
       1 AS country_id, 1 AS currency_id, 23 AS submission_period_id
FROM n CROSS JOIN hw
LEFT JOIN bank b ON n.bank_id = b.bank_id
LEFT JOIN bank_group g ON b.bank_group_id = g.bank_group_id
LEFT JOIN form fm ON n.form_id = fm.form_id
