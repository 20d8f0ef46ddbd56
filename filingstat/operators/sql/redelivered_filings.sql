-- Files delivered more than once with identical path and body.
SELECT file_path, COUNT(*) AS copies, MIN(filing_id) AS first_filing_id, MAX(filing_id) AS last_filing_id,
       MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM filing GROUP BY file_path, body HAVING COUNT(*) > 1
