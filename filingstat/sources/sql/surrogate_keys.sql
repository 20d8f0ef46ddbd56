-- Gap-free ids of incoming facts in file path, filing id and fact order after the stored maxima.
WITH hw AS (
  SELECT COALESCE(MAX(submission_id), 0) AS m1, COALESCE(MAX(submission_value_id), 0) AS m2,
         COALESCE(MAX(submission_value_type_id), 0) AS m3
  FROM submission_value),
ok AS (
  SELECT filing_id, file_path, body FROM filing
  WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.facts') = 'OBJECT'),
k AS (SELECT filing_id, file_path, json_keys(body, '$.facts') AS keys FROM ok),
e AS (SELECT filing_id, file_path, generate_subscripts(keys, 1) AS position FROM k),
n AS (SELECT filing_id, position, row_number() OVER (ORDER BY file_path, filing_id, position) AS rn FROM e)
SELECT n.filing_id, CAST(n.position AS INTEGER) AS position, hw.m1 + n.rn AS submission_id,
       hw.m2 + n.rn AS submission_value_id, hw.m3 + n.rn AS submission_value_type_id
FROM n CROSS JOIN hw
