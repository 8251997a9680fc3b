-- Defective extract rows counted by table and reason.
WITH pids AS (SELECT DISTINCT Id FROM patients), eids AS (SELECT DISTINCT Id FROM encounters),
counts AS (
  SELECT 'patients' AS table_name, 'repeated_row' AS reason, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS n_rows FROM patients
  UNION ALL SELECT 'encounters', 'unknown_patient', count(*) FILTER (WHERE PATIENT NOT IN (SELECT Id FROM pids)) FROM encounters
  UNION ALL SELECT 'encounters', 'stop_before_start', count(*) FILTER (WHERE STOP < START) FROM encounters
  UNION ALL SELECT 'encounters', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters)) FROM encounters
  UNION ALL SELECT 'conditions', 'unknown_patient', count(*) FILTER (WHERE PATIENT NOT IN (SELECT Id FROM pids)) FROM conditions
  UNION ALL SELECT 'conditions', 'unknown_encounter', count(*) FILTER (WHERE ENCOUNTER IS NOT NULL AND ENCOUNTER NOT IN (SELECT Id FROM eids)) FROM conditions
  UNION ALL SELECT 'conditions', 'stop_before_start', count(*) FILTER (WHERE STOP < START) FROM conditions
  UNION ALL SELECT 'conditions', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM conditions)) FROM conditions
  UNION ALL SELECT 'medications', 'unknown_patient', count(*) FILTER (WHERE PATIENT NOT IN (SELECT Id FROM pids)) FROM medications
  UNION ALL SELECT 'medications', 'unknown_encounter', count(*) FILTER (WHERE ENCOUNTER IS NOT NULL AND ENCOUNTER NOT IN (SELECT Id FROM eids)) FROM medications
  UNION ALL SELECT 'medications', 'stop_before_start', count(*) FILTER (WHERE STOP < START) FROM medications
  UNION ALL SELECT 'medications', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM medications)) FROM medications
  UNION ALL SELECT 'procedures', 'unknown_patient', count(*) FILTER (WHERE PATIENT NOT IN (SELECT Id FROM pids)) FROM procedures
  UNION ALL SELECT 'procedures', 'unknown_encounter', count(*) FILTER (WHERE ENCOUNTER IS NOT NULL AND ENCOUNTER NOT IN (SELECT Id FROM eids)) FROM procedures
  UNION ALL SELECT 'procedures', 'stop_before_start', count(*) FILTER (WHERE STOP < START) FROM procedures
  UNION ALL SELECT 'procedures', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM procedures)) FROM procedures
  UNION ALL SELECT 'observations', 'unknown_patient', count(*) FILTER (WHERE PATIENT NOT IN (SELECT Id FROM pids)) FROM observations
  UNION ALL SELECT 'observations', 'unknown_encounter', count(*) FILTER (WHERE ENCOUNTER IS NOT NULL AND ENCOUNTER NOT IN (SELECT Id FROM eids)) FROM observations
  UNION ALL SELECT 'observations', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM observations)) FROM observations
)
SELECT table_name, reason, n_rows FROM counts WHERE n_rows > 0
