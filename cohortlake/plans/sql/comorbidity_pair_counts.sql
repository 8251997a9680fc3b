-- Cohort members having both comorbidities of each pair of resolved labels.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
snomed AS (SELECT concept_code, min(concept_id) AS cid FROM concept
           WHERE standard_concept = 'S' AND vocabulary_id = 'SNOMED' GROUP BY concept_code),
cohort AS (
  SELECT p.person_id FROM conditions c JOIN pmap p ON c.PATIENT = p.Id JOIN snomed s ON c.CODE = s.concept_code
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
  JOIN pmap p ON c.PATIENT = p.Id JOIN cohort co ON co.person_id = p.person_id)
SELECT a.comorbidity AS label_a, b.comorbidity AS label_b,
       (SELECT count(*) FROM members ma JOIN members mb ON ma.person_id = mb.person_id
        WHERE ma.comorbidity = a.comorbidity AND mb.comorbidity = b.comorbidity) AS n_persons
FROM resolved a JOIN resolved b ON a.comorbidity < b.comorbidity
