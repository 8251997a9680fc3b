-- Share of cohort members with each comorbidity (or a descendant) at any time.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
snomed AS (SELECT concept_code, min(concept_id) AS cid FROM concept
           WHERE standard_concept = 'S' AND vocabulary_id = 'SNOMED' GROUP BY concept_code),
cohort AS (
  SELECT p.person_id, min(c.START) AS index_date
  FROM conditions c JOIN pmap p ON c.PATIENT = p.Id JOIN snomed s ON c.CODE = s.concept_code
  WHERE s.cid IN (SELECT descendant_concept_id FROM concept_ancestor
                  WHERE ancestor_concept_id = (SELECT cid FROM snomed WHERE concept_code = '69896004'))
  GROUP BY p.person_id),
labels(comorbidity, snomed_code) AS (VALUES ('Cardiovascular disease', '49601007'),
  ('Osteoporosis', '64859006'), ('Depressive disorder', '35489007'), ('Diabetes mellitus', '73211009')),
resolved AS (SELECT l.comorbidity, l.snomed_code, s.cid AS concept_id
             FROM labels l LEFT JOIN snomed s ON s.concept_code = l.snomed_code),
hits AS (
  SELECT r.comorbidity, count(DISTINCT co.person_id) AS n
  FROM resolved r JOIN concept_ancestor a ON a.ancestor_concept_id = r.concept_id
  JOIN snomed s ON s.cid = a.descendant_concept_id
  JOIN conditions c ON c.CODE = s.concept_code
  JOIN pmap p ON c.PATIENT = p.Id JOIN cohort co ON co.person_id = p.person_id
  WHERE TRUE 
  GROUP BY r.comorbidity),
n AS (SELECT count(*) AS n_cohort FROM cohort)
SELECT r.comorbidity, r.snomed_code, CAST(r.concept_id AS INTEGER) AS concept_id,
       CASE WHEN r.concept_id IS NOT NULL THEN coalesce(h.n, 0) END AS n_with,
       n.n_cohort,
       CASE WHEN r.concept_id IS NOT NULL THEN round(coalesce(h.n, 0) / n.n_cohort, 4) END AS prevalence
FROM resolved r LEFT JOIN hits h ON h.comorbidity = r.comorbidity, n
