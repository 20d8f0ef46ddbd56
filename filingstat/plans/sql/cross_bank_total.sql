-- Totals per cell signature (the signature without its entity) on the pinned date.
WITH s AS (
  SELECT *,
         (SELECT '{' || string_agg('"' || k || '":' || to_json(json_extract_string(data_point_signature, '$."' || k || '"')), ',' ORDER BY k) || '}'
          FROM unnest(json_keys(data_point_signature)) AS t(k)
          WHERE k <> 'entity' AND json_extract_string(data_point_signature, '$."' || k || '"') IS NOT NULL) AS cell_signature
  FROM submission
  WHERE reference_date = '2021-04-01T00:00:00' AND data_point_signature IS NOT NULL
    AND json_valid(data_point_signature) AND json_type(data_point_signature) = 'OBJECT')
SELECT s.reference_date, COALESCE(s.cell_signature, '{}') AS cell_signature,
       SUM(v.numeric_position) AS sum_numeric_position, COUNT(DISTINCT s.bank_id) AS n_banks,
       s.Metrics, s.Base, s.CUD, s.main_category, s.secondary_category, s.CPS, s.RCP, s.RPR, s.MCB,
       v.tab_value, v.x_axis_value, v.y_axis_value
FROM s LEFT JOIN submission_value v ON s.submission_id = v.submission_id
GROUP BY ALL
