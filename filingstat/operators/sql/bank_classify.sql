-- Bank of each filing: digits after the first 'BANK' in the file name, else 3.
WITH n AS (SELECT filing_id, regexp_extract(file_path, '[^/]*$') AS name FROM filing),
d AS (SELECT filing_id, strpos(name, 'BANK') AS pos,
             regexp_extract(substr(name, strpos(name, 'BANK') + 4), '^[0-9]+') AS digits FROM n)
SELECT filing_id, CASE WHEN pos > 0 AND digits <> '' THEN CAST(digits AS INTEGER) ELSE 3 END AS bank_id FROM d
