-- The eras of all drug and condition records, however they arrived.
SELECT person_id, 'drug' AS domain, drug_concept_id AS concept_id, drug_era_start_date AS era_start_date,
       drug_era_end_date AS era_end_date, drug_exposure_count AS n_records FROM (
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
vmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id FROM (SELECT DISTINCT Id FROM encounters) t),
std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL)
, ingredients AS (SELECT concept_id FROM concept WHERE vocabulary_id = 'RxNorm' AND concept_class_id = 'Ingredient'
                  AND standard_concept = 'S'),
links AS (SELECT DISTINCT ancestor_concept_id, descendant_concept_id FROM concept_ancestor
          WHERE ancestor_concept_id IN (SELECT concept_id FROM ingredients)),
rows AS (SELECT p.person_id, a.ancestor_concept_id AS ingredient, CAST(m.START AS DATE) AS s,
                CASE WHEN m.STOP IS NULL OR CAST(m.STOP AS DATE) < CAST(m.START AS DATE) THEN CAST(m.START AS DATE)
                     ELSE CAST(m.STOP AS DATE) END AS e 
         FROM medications m JOIN pmap p ON p.Id = m.PATIENT
         JOIN std r ON r.vocabulary_id = 'RxNorm' AND r.concept_code = m.CODE
         JOIN links a ON a.descendant_concept_id = r.cid ),
marked AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR s > max(e) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 DAY
                           THEN 1 ELSE 0 END AS opens
           FROM rows WINDOW w AS (PARTITION BY person_id, ingredient ORDER BY s, e)),
grouped AS (SELECT *, sum(opens) OVER (PARTITION BY person_id, ingredient ORDER BY s, e
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM marked)
SELECT person_id, ingredient AS drug_concept_id, min(s) AS drug_era_start_date, max(e) AS drug_era_end_date, count(*) AS drug_exposure_count
FROM grouped GROUP BY person_id, ingredient, g
)
UNION ALL
SELECT person_id, 'condition', condition_concept_id, condition_era_start_date, condition_era_end_date,
       condition_occurrence_count FROM (
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
vmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id FROM (SELECT DISTINCT Id FROM encounters) t),
std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL)
, occ AS (SELECT p.person_id, s2.cid AS condition_concept_id, c.START AS s,
                 greatest(coalesce(c.STOP, c.START + INTERVAL 1 DAY), c.START) AS e
          FROM conditions c JOIN pmap p ON p.Id = c.PATIENT
          JOIN std s2 ON s2.vocabulary_id = 'SNOMED' AND s2.concept_code = c.CODE),
marked AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR s > max(e) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 DAY
                           THEN 1 ELSE 0 END AS opens
           FROM occ WINDOW w AS (PARTITION BY person_id, condition_concept_id ORDER BY s, e)),
grouped AS (SELECT *, sum(opens) OVER (PARTITION BY person_id, condition_concept_id ORDER BY s, e
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM marked)
SELECT person_id, condition_concept_id, CAST(min(s) AS DATE) AS condition_era_start_date,
       CAST(max(e) AS DATE) AS condition_era_end_date, count(*) AS condition_occurrence_count
FROM grouped GROUP BY person_id, condition_concept_id, g
)
