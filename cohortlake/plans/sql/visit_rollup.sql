-- Each patient's overlapping or adjacent encounters of one class merged into visits.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
vmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id FROM (SELECT DISTINCT Id FROM encounters) t),
std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL)
, iv AS (SELECT e.PATIENT AS patient, lower(trim(e.ENCOUNTERCLASS)) AS encounter_class, CAST(e.START AS DATE) AS s,
                CASE WHEN e.STOP IS NULL OR e.STOP < e.START THEN CAST(e.START AS DATE) ELSE CAST(e.STOP AS DATE) END AS e
         FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY Id) = 1) e
         WHERE e.PATIENT IN (SELECT Id FROM pmap)),
marked AS (SELECT *, CASE WHEN s > max(e) OVER (PARTITION BY patient, encounter_class ORDER BY s, e
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 1 DAY
                           OR row_number() OVER (PARTITION BY patient, encounter_class ORDER BY s, e) = 1
                      THEN 1 ELSE 0 END AS opens FROM iv),
grouped AS (SELECT *, sum(opens) OVER (PARTITION BY patient, encounter_class ORDER BY s, e
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM marked)
SELECT patient, encounter_class, min(s) AS visit_start_date, max(e) AS visit_end_date, count(*) AS n_encounters
FROM grouped GROUP BY patient, encounter_class, g
