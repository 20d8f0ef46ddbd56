-- The stored facts in standard form: usual member spellings, dates with a time, current names, matching signatures.
WITH m AS (
  UNPIVOT (SELECT Metrics, Base, CUD, main_category, CPS, RCP, RPR, MCB FROM submission)
  ON Metrics, Base, CUD, main_category, CPS, RCP, RPR, MCB INTO NAME c VALUE v),
t AS (SELECT c, v, regexp_replace(v, '^\s+|\s+$', '', 'g') AS trimmed FROM m),
n AS (SELECT c, trimmed, COUNT(*) AS n FROM t GROUP BY ALL),
usual AS (SELECT c, lower(trimmed) AS class, first(trimmed ORDER BY n DESC, trimmed) AS w FROM n GROUP BY ALL),
k AS (SELECT DISTINCT t.c, t.v, usual.w FROM t JOIN usual ON t.c = usual.c AND lower(t.trimmed) = usual.class),
s AS (
  SELECT s.*, k1.w AS k1, k2.w AS k2, k3.w AS k3, k4.w AS k4, k5.w AS k5, k6.w AS k6, k7.w AS k7, k8.w AS k8,
         CASE WHEN regexp_full_match(reference_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN reference_date || 'T00:00:00' ELSE reference_date END AS d,
         CASE WHEN json_valid(data_point_signature) AND json_type(
                CASE WHEN json_valid(data_point_signature) THEN data_point_signature END) = 'OBJECT'
              THEN data_point_signature END AS j
  FROM (SELECT DISTINCT * FROM submission) s
  LEFT JOIN k k1 ON k1.c = 'Metrics' AND k1.v = s.Metrics
  LEFT JOIN k k2 ON k2.c = 'Base' AND k2.v = s.Base
  LEFT JOIN k k3 ON k3.c = 'CUD' AND k3.v = s.CUD
  LEFT JOIN k k4 ON k4.c = 'main_category' AND k4.v = s.main_category
  LEFT JOIN k k5 ON k5.c = 'CPS' AND k5.v = s.CPS
  LEFT JOIN k k6 ON k6.c = 'RCP' AND k6.v = s.RCP
  LEFT JOIN k k7 ON k7.c = 'RPR' AND k7.v = s.RPR
  LEFT JOIN k k8 ON k8.c = 'MCB' AND k8.v = s.MCB),
e AS (SELECT *, unnest(json_keys(j)) AS m FROM s WHERE j IS NOT NULL),
x AS (SELECT *, json_extract_string(j, '$."' || m || '"') AS x FROM e),
g AS (
  SELECT submission_id, '{' || string_agg(to_json(m) || ':' || to_json(CASE
           WHEN m = 'period' AND x = reference_date THEN d
           WHEN m = 'concept' AND x = Metrics THEN k1
           WHEN m = 'eba_dim:BAS' AND x = Base THEN k2
           WHEN m = 'boe_dim:CUD' AND x = CUD THEN k3
           WHEN m = 'eba_dim:MCY' AND x = main_category THEN k4
           WHEN m = 'eba_dim:CPS' AND x = CPS THEN k5
           WHEN m = 'eba_dim:RCP' AND x = RCP THEN k6
           WHEN m = 'eba_dim:RPR' AND x = RPR THEN k7
           WHEN m = 'eba_dim:MCB' AND x = MCB THEN k8
           ELSE x END), ',' ORDER BY m) || '}' AS signature
  FROM x WHERE x IS NOT NULL GROUP BY submission_id)
SELECT s.submission_id,
       CASE WHEN j IS NULL THEN data_point_signature ELSE COALESCE(g.signature, '{}') END AS data_point_signature,
       d AS reference_date, currency_id, country_id, submission_period_id, s.form_id, f.form AS form_name, s.bank_id,
       b.bank_name, k1 AS Metrics, k2 AS Base, k3 AS CUD, k4 AS main_category, secondary_category, k5 AS CPS,
       k6 AS RCP, k7 AS RPR, k8 AS MCB, "timestamp", dimensions, bg.bank_group
FROM s LEFT JOIN g ON s.submission_id = g.submission_id
LEFT JOIN bank b ON s.bank_id = b.bank_id LEFT JOIN bank_group bg ON b.bank_group_id = bg.bank_group_id
LEFT JOIN form f ON s.form_id = f.form_id
