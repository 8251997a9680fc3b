-- Load gate status.
SELECT 'patients_not_empty' AS "check", 'fatal' AS level, (SELECT count(*) FROM patients) > 0 AS passed
UNION ALL SELECT 'person_not_empty', 'warning', (SELECT count(DISTINCT Id) FROM patients WHERE Id IS NOT NULL) > 0
