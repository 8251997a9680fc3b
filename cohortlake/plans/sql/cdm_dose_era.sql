-- Eras of constant dose and unit per person and ingredient, at most 30 days apart.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
vmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id FROM (SELECT DISTINCT Id FROM encounters) t),
std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL)
, ingredients AS (SELECT concept_id FROM concept WHERE vocabulary_id = 'RxNorm' AND concept_class_id = 'Ingredient'
                  AND standard_concept = 'S'),
links AS (SELECT DISTINCT ancestor_concept_id, descendant_concept_id FROM concept_ancestor
          WHERE ancestor_concept_id IN (SELECT concept_id FROM ingredients)),
rows AS (SELECT p.person_id, a.ancestor_concept_id AS ingredient, CAST(m.START AS DATE) AS s,
                CASE WHEN m.STOP IS NULL OR CAST(m.STOP AS DATE) < CAST(m.START AS DATE) THEN CAST(m.START AS DATE)
                     ELSE CAST(m.STOP AS DATE) END AS e , ds.amount_unit_concept_id AS unit, CASE WHEN regexp_matches(trim(ds.amount_value), '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(ds.amount_value) AS DECIMAL(38, 10)) END AS dose
         FROM medications m JOIN pmap p ON p.Id = m.PATIENT
         JOIN std r ON r.vocabulary_id = 'RxNorm' AND r.concept_code = m.CODE
         JOIN links a ON a.descendant_concept_id = r.cid JOIN drug_strength ds ON ds.drug_concept_id = r.cid AND ds.ingredient_concept_id = a.ancestor_concept_id),
marked AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR s > max(e) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 DAY
                           THEN 1 ELSE 0 END AS opens
           FROM rows WINDOW w AS (PARTITION BY person_id, ingredient, unit, dose ORDER BY s, e)),
grouped AS (SELECT *, sum(opens) OVER (PARTITION BY person_id, ingredient, unit, dose ORDER BY s, e
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM marked)
SELECT person_id, ingredient AS drug_concept_id, unit AS unit_concept_id, CAST(dose AS DOUBLE) AS dose_value,
       min(s) AS dose_era_start_date, max(e) AS dose_era_end_date
FROM grouped WHERE unit IS NOT NULL AND dose IS NOT NULL GROUP BY person_id, ingredient, unit, dose, g
