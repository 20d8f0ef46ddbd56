-- Stored member columns that disagree with the dimensions inside the signature.
WITH s AS (
  SELECT * FROM submission
  WHERE data_point_signature IS NOT NULL AND json_valid(data_point_signature)
    AND json_type(data_point_signature) = 'OBJECT'),
pairs AS (
  SELECT submission_id, form_id, 'reference_date' AS column_name, reference_date AS column_value,
         json_extract_string(data_point_signature, '$."period"') AS signature_value FROM s
  UNION ALL SELECT submission_id, form_id, 'Metrics', Metrics, json_extract_string(data_point_signature, '$."concept"') FROM s
  UNION ALL SELECT submission_id, form_id, 'Base', Base, json_extract_string(data_point_signature, '$."eba_dim:BAS"') FROM s
  UNION ALL SELECT submission_id, form_id, 'CUD', CUD, json_extract_string(data_point_signature, '$."boe_dim:CUD"') FROM s
  UNION ALL SELECT submission_id, form_id, 'main_category', main_category, json_extract_string(data_point_signature, '$."eba_dim:MCY"') FROM s
  UNION ALL SELECT submission_id, form_id, 'CPS', CPS, json_extract_string(data_point_signature, '$."eba_dim:CPS"') FROM s
  UNION ALL SELECT submission_id, form_id, 'RCP', RCP, json_extract_string(data_point_signature, '$."eba_dim:RCP"') FROM s
  UNION ALL SELECT submission_id, form_id, 'RPR', RPR, json_extract_string(data_point_signature, '$."eba_dim:RPR"') FROM s
  UNION ALL SELECT submission_id, form_id, 'MCB', MCB, json_extract_string(data_point_signature, '$."eba_dim:MCB"') FROM s)
SELECT submission_id, column_name, column_value, signature_value FROM pairs
WHERE column_value IS DISTINCT FROM signature_value
  AND NOT (column_name = 'RPR' AND form_id = 2)
