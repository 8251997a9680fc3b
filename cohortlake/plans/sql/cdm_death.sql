-- One death row per patient with a death date.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
vmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id FROM (SELECT DISTINCT Id FROM encounters) t),
std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL)
SELECT DISTINCT m.person_id, x.DEATHDATE AS death_date, 32817 AS death_type_concept_id
FROM patients x JOIN pmap m ON m.Id = x.Id WHERE x.DEATHDATE IS NOT NULL
