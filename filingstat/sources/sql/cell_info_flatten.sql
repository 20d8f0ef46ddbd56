-- Table code, x and y of the first cell-info entry of every incoming fact.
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
       right(json_extract_string(fact, '$."cfl:extendedDataPointInfo"[0].table'), 11) AS tab_value,
       json_extract_string(fact, '$."cfl:extendedDataPointInfo"[0].x') AS x_axis_value,
       json_extract_string(fact, '$."cfl:extendedDataPointInfo"[0].y') AS y_axis_value,
       CAST(COALESCE(json_array_length(fact, '$."cfl:extendedDataPointInfo"'), 0) AS INTEGER) AS info_count
FROM f
