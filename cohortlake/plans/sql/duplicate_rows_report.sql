-- Exact repeated rows per extract.
SELECT 'patients' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS n_distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS n_repeated, count(DISTINCT Id) AS n_distinct_ids FROM patients
UNION ALL
SELECT 'encounters', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters)), count(DISTINCT Id) FROM encounters
UNION ALL
SELECT 'conditions', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM conditions)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM conditions)), NULL FROM conditions
UNION ALL
SELECT 'medications', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM medications)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM medications)), NULL FROM medications
UNION ALL
SELECT 'procedures', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM procedures)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM procedures)), NULL FROM procedures
UNION ALL
SELECT 'observations', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM observations)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM observations)), NULL FROM observations
