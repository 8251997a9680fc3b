-- Rows and patients of the extracts beside the patient records.
SELECT 'devices' AS table_name, count(*) AS rows_loaded, count(DISTINCT PATIENT) AS n_patients FROM devices
UNION ALL SELECT 'organizations', count(*), NULL FROM organizations
UNION ALL SELECT 'providers', count(*), NULL FROM providers
UNION ALL SELECT 'payers', count(*), NULL FROM payers
