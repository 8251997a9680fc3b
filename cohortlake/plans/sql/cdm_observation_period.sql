-- One observation period per person, birth to death or 2026-12-31.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
vmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id FROM (SELECT DISTINCT Id FROM encounters) t),
std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL)
, p AS (SELECT m.person_id, any_value(x.BIRTHDATE) AS b, any_value(x.DEATHDATE) AS d
        FROM patients x JOIN pmap m ON m.Id = x.Id GROUP BY m.person_id)
SELECT person_id AS observation_period_id, person_id, b AS observation_period_start_date,
       coalesce(d, DATE '2026-12-31') AS observation_period_end_date, 32817 AS period_type_concept_id
FROM p
