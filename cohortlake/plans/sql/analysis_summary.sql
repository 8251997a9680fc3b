-- Study summary counts.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
vmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id FROM (SELECT DISTINCT Id FROM encounters) t),
snomed AS (SELECT concept_code, min(concept_id) AS cid FROM concept
           WHERE standard_concept = 'S' AND vocabulary_id = 'SNOMED' GROUP BY concept_code),
loinc AS (SELECT concept_code, min(concept_id) AS cid FROM concept
          WHERE standard_concept = 'S' AND vocabulary_id = 'LOINC' GROUP BY concept_code),
rxnorm AS (SELECT concept_code, min(concept_id) AS cid FROM concept
           WHERE standard_concept = 'S' AND vocabulary_id = 'RxNorm' GROUP BY concept_code),
cohort AS (
  SELECT p.person_id, min(c.START) AS index_date
  FROM conditions c JOIN pmap p ON c.PATIENT = p.Id JOIN snomed s ON c.CODE = s.concept_code
  WHERE s.cid IN (SELECT descendant_concept_id FROM concept_ancestor
                  WHERE ancestor_concept_id = (SELECT cid FROM snomed WHERE concept_code = '69896004'))
  GROUP BY p.person_id),
markers(marker, code) AS (VALUES ('C-reactive protein', '1988-5'), ('Erythrocyte sedimentation rate', '4537-7')),
progression AS (
  SELECT CAST(l.cid AS INTEGER) AS measurement_concept_id, co.person_id,
         CAST(o.DATE AS DATE) AS measurement_date,
         datediff('day', co.index_date, CAST(o.DATE AS DATE)) AS days_from_index,
         CASE WHEN regexp_matches(regexp_replace(o.VALUE, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(o.VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value_as_number,
         m.marker
  FROM observations o
  JOIN loinc l ON o.CODE = l.concept_code
  JOIN markers m ON l.cid = (SELECT cid FROM loinc WHERE concept_code = m.code)
  JOIN pmap p ON o.PATIENT = p.Id JOIN cohort co ON co.person_id = p.person_id
  WHERE o.TYPE IS NULL OR o.TYPE NOT IN ('text', 'string', 'social-history')),
agents(ingredient, drug_class) AS (VALUES ('methotrexate', 'DMARD'), ('hydroxychloroquine', 'DMARD'),
  ('sulfasalazine', 'DMARD'), ('leflunomide', 'DMARD'), ('adalimumab', 'biologic'), ('etanercept', 'biologic'),
  ('infliximab', 'biologic'), ('rituximab', 'biologic'), ('tocilizumab', 'biologic'), ('abatacept', 'biologic')),
ingredients AS (
  SELECT c.concept_id, a.ingredient, a.drug_class FROM concept c JOIN agents a ON lower(c.concept_name) = a.ingredient
  WHERE c.vocabulary_id = 'RxNorm' AND c.concept_class_id = 'Ingredient' AND c.standard_concept = 'S'),
exposure_rows AS (
  SELECT co.person_id, co.index_date, i.concept_id AS ingredient_concept_id, i.ingredient, i.drug_class,
         m.START, CAST(m.START AS DATE) AS exposure_date
  FROM medications m JOIN rxnorm r ON m.CODE = r.concept_code
  JOIN (SELECT DISTINCT ancestor_concept_id, descendant_concept_id FROM concept_ancestor) a ON a.descendant_concept_id = r.cid
  JOIN ingredients i ON i.concept_id = a.ancestor_concept_id
  JOIN pmap p ON m.PATIENT = p.Id JOIN cohort co ON co.person_id = p.person_id),
exposures AS (
  SELECT person_id, ingredient, drug_class, min(exposure_date) AS first_exposure_date,
         datediff('day', any_value(index_date), min(exposure_date)) AS days_from_index
  FROM exposure_rows GROUP BY person_id, ingredient_concept_id, ingredient, drug_class),
first_treatment AS (
  SELECT person_id, first_exposure_date AS first_treatment_date, ingredient AS first_agent,
         drug_class AS first_agent_class, days_from_index
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY first_exposure_date, ingredient) AS rn
        FROM exposures) x WHERE rn = 1)
SELECT (SELECT count(*) FROM cohort) AS n_cohort, (SELECT count(*) FROM progression) AS n_measurement_rows,
       (SELECT count(*) FROM exposures) AS n_exposure_rows, (SELECT count(*) FROM first_treatment) AS n_treated
