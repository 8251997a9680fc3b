-- The study's code lists resolved to one standard concept id per code.
WITH codes(vocabulary_id, code) AS (VALUES ('SNOMED', '69896004'), ('SNOMED', '49601007'), ('SNOMED', '64859006'),
  ('SNOMED', '35489007'), ('SNOMED', '73211009'), ('LOINC', '1988-5'), ('LOINC', '4537-7'))
SELECT c.vocabulary_id, c.code,
       (SELECT min(concept_id) FROM concept x WHERE x.standard_concept = 'S' AND x.vocabulary_id = c.vocabulary_id
          AND x.concept_code = c.code) AS concept_id
FROM codes c
