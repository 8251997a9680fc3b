-- Number of cohort members.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
snomed AS (SELECT concept_code, min(concept_id) AS cid FROM concept
           WHERE standard_concept = 'S' AND vocabulary_id = 'SNOMED' GROUP BY concept_code),
descendants AS (SELECT DISTINCT descendant_concept_id AS cid FROM concept_ancestor
                WHERE ancestor_concept_id IN (SELECT cid FROM snomed WHERE concept_code = '69896004'))
SELECT count(DISTINCT p.person_id) AS n_cohort
FROM conditions c JOIN pmap p ON c.PATIENT = p.Id JOIN snomed s ON c.CODE = s.concept_code
WHERE s.cid IN (SELECT cid FROM descendants)
