-- Rows and patients per extract with events before birth or after death.
WITH events AS (
  SELECT 'encounters' AS table_name, PATIENT, CAST(START AS DATE) AS day FROM encounters
  UNION ALL SELECT 'conditions' AS table_name, PATIENT, CAST(START AS DATE) AS day FROM conditions
  UNION ALL SELECT 'medications' AS table_name, PATIENT, CAST(START AS DATE) AS day FROM medications
  UNION ALL SELECT 'procedures' AS table_name, PATIENT, CAST(START AS DATE) AS day FROM procedures
  UNION ALL SELECT 'observations' AS table_name, PATIENT, CAST(DATE AS DATE) AS day FROM observations
  UNION ALL SELECT 'devices' AS table_name, PATIENT, CAST(START AS DATE) AS day FROM devices),
lives AS (SELECT DISTINCT Id, BIRTHDATE, DEATHDATE FROM patients),
dated AS (SELECT e.*, l.BIRTHDATE, l.DEATHDATE FROM events e JOIN lives l ON l.Id = e.PATIENT)
SELECT table_name, 'before_birth' AS reason, count(*) AS n_rows, count(DISTINCT PATIENT) AS n_patients
FROM dated WHERE day < BIRTHDATE GROUP BY table_name
UNION ALL
SELECT table_name, 'after_death', count(*), count(DISTINCT PATIENT) FROM dated WHERE day > DEATHDATE GROUP BY table_name
