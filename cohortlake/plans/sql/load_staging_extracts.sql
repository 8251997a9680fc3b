-- Rows loaded per extract.
SELECT 'patients' AS table_name, count(*) AS rows_loaded FROM patients
UNION ALL SELECT 'encounters', count(*) FROM encounters
UNION ALL SELECT 'conditions', count(*) FROM conditions
UNION ALL SELECT 'medications', count(*) FROM medications
UNION ALL SELECT 'procedures', count(*) FROM procedures
UNION ALL SELECT 'observations', count(*) FROM observations
