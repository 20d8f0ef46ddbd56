-- Form of each filing from the file name.
SELECT filing_id,
       CASE WHEN contains(regexp_extract(file_path, '[^/]*$'), 'pb') THEN 2
            WHEN contains(regexp_extract(file_path, '[^/]*$'), 'bt') THEN 3 ELSE 1 END AS form_id
FROM filing
