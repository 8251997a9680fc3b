-- Event rows of unknown patients, without an encounter, or of unknown encounters.
WITH pids AS (SELECT DISTINCT Id FROM patients), eids AS (SELECT DISTINCT Id FROM encounters)
SELECT 'encounters' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE PATIENT NOT IN (SELECT Id FROM pids)) AS n_unknown_patient,
       0 AS n_null_encounter, 0 AS n_unknown_encounter FROM encounters
UNION ALL SELECT 'conditions', count(*), count(*) FILTER (WHERE PATIENT NOT IN (SELECT Id FROM pids)),
       count(*) FILTER (WHERE ENCOUNTER IS NULL), count(*) FILTER (WHERE ENCOUNTER IS NOT NULL AND ENCOUNTER NOT IN (SELECT Id FROM eids)) FROM conditions
UNION ALL SELECT 'medications', count(*), count(*) FILTER (WHERE PATIENT NOT IN (SELECT Id FROM pids)),
       count(*) FILTER (WHERE ENCOUNTER IS NULL), count(*) FILTER (WHERE ENCOUNTER IS NOT NULL AND ENCOUNTER NOT IN (SELECT Id FROM eids)) FROM medications
UNION ALL SELECT 'procedures', count(*), count(*) FILTER (WHERE PATIENT NOT IN (SELECT Id FROM pids)),
       count(*) FILTER (WHERE ENCOUNTER IS NULL), count(*) FILTER (WHERE ENCOUNTER IS NOT NULL AND ENCOUNTER NOT IN (SELECT Id FROM eids)) FROM procedures
UNION ALL SELECT 'observations', count(*), count(*) FILTER (WHERE PATIENT NOT IN (SELECT Id FROM pids)),
       count(*) FILTER (WHERE ENCOUNTER IS NULL), count(*) FILTER (WHERE ENCOUNTER IS NOT NULL AND ENCOUNTER NOT IN (SELECT Id FROM eids)) FROM observations
