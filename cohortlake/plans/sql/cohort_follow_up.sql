-- Observed days before and after the index date for every cohort member.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
people AS (SELECT p.person_id, any_value(x.BIRTHDATE) AS birth, any_value(x.DEATHDATE) AS death
           FROM pmap p JOIN patients x ON x.Id = p.Id GROUP BY p.person_id),
snomed AS (SELECT concept_code, min(concept_id) AS cid FROM concept
           WHERE standard_concept = 'S' AND vocabulary_id = 'SNOMED' GROUP BY concept_code),
cohort AS (
  SELECT p.person_id, min(c.START) AS index_date
  FROM conditions c JOIN pmap p ON c.PATIENT = p.Id JOIN snomed s ON c.CODE = s.concept_code
  WHERE s.cid IN (SELECT descendant_concept_id FROM concept_ancestor
                  WHERE ancestor_concept_id = (SELECT cid FROM snomed WHERE concept_code = '69896004'))
  GROUP BY p.person_id)
SELECT co.person_id, co.index_date, datediff('day', pe.birth, co.index_date) AS days_before_index,
       datediff('day', co.index_date, coalesce(pe.death, DATE '2026-12-31')) AS days_after_index,
       pe.death IS NOT NULL AS died
FROM cohort co JOIN people pe ON pe.person_id = co.person_id
