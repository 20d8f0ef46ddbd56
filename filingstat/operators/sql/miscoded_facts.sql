-- Facts whose coding differs in one dimension from one that at least five times as many banks use.
WITH s AS (
  SELECT DISTINCT submission_id, bank_id, data_point_signature AS sig FROM submission
  WHERE json_valid(data_point_signature)
    AND json_type(CASE WHEN json_valid(data_point_signature) THEN data_point_signature END) = 'OBJECT'),
members AS (
  SELECT submission_id, bank_id, k, json_extract_string(sig, '$."' || k || '"') AS v
  FROM (SELECT *, unnest(json_keys(sig)) AS k FROM s)
  WHERE k NOT IN ('entity', 'period') AND json_extract_string(sig, '$."' || k || '"') IS NOT NULL),
facts AS (
  SELECT s.submission_id, s.bank_id, COALESCE(list(struct_pack(k := m.k, v := m.v) ORDER BY m.k) FILTER (WHERE m.k IS NOT NULL), []) AS coding
  FROM s LEFT JOIN members m USING (submission_id, bank_id) GROUP BY ALL),
codings AS (SELECT coding, COUNT(DISTINCT bank_id) AS n FROM facts GROUP BY coding),
rests AS (
  SELECT coding, n, coding[i].k AS dimension, coding[i].v AS member, list_filter(coding, lambda x: x.k <> coding[i].k) AS rest
  FROM (SELECT *, unnest(range(1, len(coding) + 1)) AS i FROM codings)),
pairs AS (
  SELECT a.coding, a.n, a.dimension, a.member, b.member AS usual_member, b.n AS usual_n
  FROM rests a JOIN rests b ON a.rest = b.rest AND a.dimension = b.dimension AND a.member <> b.member
  UNION ALL SELECT a.coding, a.n, a.dimension, a.member, NULL, b.n FROM rests a JOIN codings b ON a.rest = b.coding
  UNION ALL SELECT b.coding, b.n, a.dimension, NULL, a.member, a.n FROM rests a JOIN codings b ON a.rest = b.coding)
SELECT f.submission_id, f.bank_id, p.dimension, p.member, p.usual_member, p.n AS n_banks, p.usual_n AS usual_banks
FROM facts f JOIN pairs p USING (coding) WHERE p.usual_n >= 5 * p.n
