-- Signatures in use with their row counts.
SELECT data_point_signature, COUNT(*) AS n_rows FROM submission
WHERE data_point_signature IS NOT NULL GROUP BY data_point_signature
