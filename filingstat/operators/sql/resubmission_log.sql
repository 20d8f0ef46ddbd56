-- Deliveries and resubmissions per bank, form and period named in the file name.
WITH n AS (SELECT regexp_extract(file_path, '[^/]*$') AS name, received_at FROM filing),
p AS (
  SELECT CASE WHEN strpos(name, 'BANK') > 0
                   AND regexp_extract(substr(name, strpos(name, 'BANK') + 4), '^[0-9]+') <> ''
              THEN CAST(regexp_extract(substr(name, strpos(name, 'BANK') + 4), '^[0-9]+') AS INTEGER)
              ELSE 3 END AS bank_id,
         CASE WHEN contains(name, 'pb') THEN 2 WHEN contains(name, 'bt') THEN 3 ELSE 1 END AS form_id,
         NULLIF(regexp_extract(name, '([0-9]{4}-[0-9]{2})', 1), '') AS name_period,
         COALESCE(CAST(NULLIF(regexp_extract(name, '_r([0-9]+)(\.[^.]*)?$', 1), '') AS INTEGER), 0) AS revision,
         received_at
  FROM n)
SELECT bank_id, form_id, name_period, COUNT(*) AS deliveries,
       COUNT(*) FILTER (WHERE revision > 0) AS resubmissions, MAX(revision) AS max_revision,
       MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM p GROUP BY bank_id, form_id, name_period
