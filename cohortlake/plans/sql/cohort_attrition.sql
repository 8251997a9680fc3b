-- Patients left after each selection step.
WITH snomed AS (SELECT concept_code, min(concept_id) AS cid FROM concept
                WHERE standard_concept = 'S' AND vocabulary_id = 'SNOMED' GROUP BY concept_code),
dcodes AS (SELECT concept_code FROM snomed WHERE cid IN (
             SELECT descendant_concept_id FROM concept_ancestor
             WHERE ancestor_concept_id = (SELECT cid FROM snomed WHERE concept_code = '69896004'))
           UNION SELECT '69896004'),
ids AS (SELECT DISTINCT Id FROM patients),
aged AS (SELECT DISTINCT Id FROM patients WHERE BIRTHDATE IS NOT NULL AND
         2026 - year(BIRTHDATE) - CASE WHEN 1231 < month(BIRTHDATE) * 100 + day(BIRTHDATE) THEN 1 ELSE 0 END BETWEEN 45 AND 120),
diag AS (SELECT Id FROM aged WHERE Id IN (SELECT PATIENT FROM conditions WHERE CODE IN (SELECT concept_code FROM dcodes))),
exact AS (SELECT Id FROM diag WHERE Id IN (SELECT PATIENT FROM conditions WHERE CODE = '69896004'))
SELECT 1 AS step_order, 'all' AS step, count(*) AS n_patients FROM ids
UNION ALL SELECT 2, 'age', count(*) FROM aged
UNION ALL SELECT 3, 'diagnosed', count(*) FROM diag
UNION ALL SELECT 4, 'exact_code', count(*) FROM exact
