-- The three flash reports compared per K group on the pinned date.
WITH bg AS (
  SELECT b.bank_id, g.bank_group FROM bank b LEFT JOIN bank_group g ON b.bank_group_id = g.bank_group_id),
j AS (
  SELECT s.*, v.numeric_position, v.tab_value, v.x_axis_value, v.y_axis_value, bg.bank_group
  FROM submission s LEFT JOIN submission_value v ON s.submission_id = v.submission_id
  LEFT JOIN bg ON s.bank_id = bg.bank_id
  WHERE s.data_point_signature IS NOT NULL AND s.reference_date = '2021-04-01T00:00:00'),
box AS (
  SELECT reference_date, data_point_signature, Metrics, Base, CUD, main_category, secondary_category, CPS, RCP,
         RPR, MCB, tab_value, x_axis_value, y_axis_value, SUM(numeric_position) AS v
  FROM j GROUP BY ALL),
grp AS (
  SELECT reference_date, data_point_signature, Metrics, Base, CUD, main_category, secondary_category, CPS, RCP,
         RPR, MCB, tab_value, x_axis_value, y_axis_value, SUM(v) AS v
  FROM (SELECT reference_date, data_point_signature, Metrics, Base, CUD, main_category, secondary_category,
               CPS, RCP, RPR, MCB, tab_value, x_axis_value, y_axis_value, bank_group, SUM(numeric_position) AS v
        FROM j GROUP BY ALL) GROUP BY ALL),
cty AS (
  SELECT reference_date, data_point_signature, Metrics, Base, CUD, main_category, secondary_category, CPS, RCP,
         RPR, MCB, tab_value, x_axis_value, y_axis_value, SUM(v) AS v
  FROM (SELECT reference_date, data_point_signature, Metrics, Base, CUD, main_category, secondary_category,
               CPS, RCP, RPR, MCB, tab_value, x_axis_value, y_axis_value, country_id, SUM(numeric_position) AS v
        FROM j GROUP BY ALL) GROUP BY ALL)
SELECT box.reference_date, box.data_point_signature, box.Metrics, box.Base, box.CUD, box.main_category,
       box.secondary_category, box.CPS, box.RCP, box.RPR, box.MCB, box.tab_value, box.x_axis_value,
       box.y_axis_value, box.v AS box_sum, grp.v AS group_sum, cty.v AS country_sum,
       (box.v IS NULL AND grp.v IS NULL AND cty.v IS NULL)
       OR COALESCE(abs(box.v - grp.v) <= 1e-9 * greatest(abs(box.v), abs(grp.v))
                   AND abs(box.v - cty.v) <= 1e-9 * greatest(abs(box.v), abs(cty.v))
                   AND abs(grp.v - cty.v) <= 1e-9 * greatest(abs(grp.v), abs(cty.v)), FALSE) AS agree
FROM box
JOIN grp ON box.reference_date IS NOT DISTINCT FROM grp.reference_date
  AND box.data_point_signature IS NOT DISTINCT FROM grp.data_point_signature
  AND box.Metrics IS NOT DISTINCT FROM grp.Metrics AND box.Base IS NOT DISTINCT FROM grp.Base
  AND box.CUD IS NOT DISTINCT FROM grp.CUD AND box.main_category IS NOT DISTINCT FROM grp.main_category
  AND box.secondary_category IS NOT DISTINCT FROM grp.secondary_category
  AND box.CPS IS NOT DISTINCT FROM grp.CPS AND box.RCP IS NOT DISTINCT FROM grp.RCP
  AND box.RPR IS NOT DISTINCT FROM grp.RPR AND box.MCB IS NOT DISTINCT FROM grp.MCB
  AND box.tab_value IS NOT DISTINCT FROM grp.tab_value AND box.x_axis_value IS NOT DISTINCT FROM grp.x_axis_value
  AND box.y_axis_value IS NOT DISTINCT FROM grp.y_axis_value
JOIN cty ON box.reference_date IS NOT DISTINCT FROM cty.reference_date
  AND box.data_point_signature IS NOT DISTINCT FROM cty.data_point_signature
  AND box.Metrics IS NOT DISTINCT FROM cty.Metrics AND box.Base IS NOT DISTINCT FROM cty.Base
  AND box.CUD IS NOT DISTINCT FROM cty.CUD AND box.main_category IS NOT DISTINCT FROM cty.main_category
  AND box.secondary_category IS NOT DISTINCT FROM cty.secondary_category
  AND box.CPS IS NOT DISTINCT FROM cty.CPS AND box.RCP IS NOT DISTINCT FROM cty.RCP
  AND box.RPR IS NOT DISTINCT FROM cty.RPR AND box.MCB IS NOT DISTINCT FROM cty.MCB
  AND box.tab_value IS NOT DISTINCT FROM cty.tab_value AND box.x_axis_value IS NOT DISTINCT FROM cty.x_axis_value
  AND box.y_axis_value IS NOT DISTINCT FROM cty.y_axis_value
