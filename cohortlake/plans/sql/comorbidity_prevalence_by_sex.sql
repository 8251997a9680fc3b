-- Comorbidity prevalence per resolved label and recorded gender value.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id, any_value(GENDER) AS gender
              FROM patients GROUP BY Id),
snomed AS (SELECT concept_code, min(concept_id) AS cid FROM concept
           WHERE standard_concept = 'S' AND vocabulary_id = 'SNOMED' GROUP BY concept_code),
cohort AS (
  SELECT p.person_id, any_value(p.gender) AS gender, min(c.START) AS index_date
  FROM conditions c JOIN pmap p ON c.PATIENT = p.Id JOIN snomed s ON c.CODE = s.concept_code
  WHERE s.cid IN (SELECT descendant_concept_id FROM concept_ancestor
                  WHERE ancestor_concept_id = (SELECT cid FROM snomed WHERE concept_code = '69896004'))
  GROUP BY p.person_id),
labels(comorbidity, snomed_code) AS (VALUES ('Cardiovascular disease', '49601007'),
  ('Osteoporosis', '64859006'), ('Depressive disorder', '35489007'), ('Diabetes mellitus', '73211009')),
resolved AS (SELECT l.comorbidity, s.cid AS concept_id FROM labels l JOIN snomed s ON s.concept_code = l.snomed_code),
members AS (
  SELECT DISTINCT r.comorbidity, co.person_id
  FROM resolved r JOIN concept_ancestor a ON a.ancestor_concept_id = r.concept_id
  JOIN snomed s ON s.cid = a.descendant_concept_id
  JOIN conditions c ON c.CODE = s.concept_code
  JOIN pmap p ON c.PATIENT = p.Id JOIN cohort co ON co.person_id = p.person_id),
groups AS (SELECT gender, count(*) AS n_cohort FROM cohort GROUP BY gender)
SELECT r.comorbidity, g.gender AS gender_source_value,
       count(m.person_id) AS n_with, g.n_cohort,
       round(count(m.person_id) / g.n_cohort, 4) AS prevalence
FROM resolved r CROSS JOIN groups g
LEFT JOIN (members m JOIN cohort co ON co.person_id = m.person_id)
  ON m.comorbidity = r.comorbidity AND co.gender IS NOT DISTINCT FROM g.gender
GROUP BY r.comorbidity, g.gender, g.n_cohort
