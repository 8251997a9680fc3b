-- Records per cohort member, domain and concept in the year before the index date.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
snomed AS (SELECT concept_code, min(concept_id) AS cid FROM concept
           WHERE standard_concept = 'S' AND vocabulary_id = 'SNOMED' GROUP BY concept_code),
disease AS (SELECT cid FROM snomed WHERE concept_code = '69896004'),
descendants AS (SELECT DISTINCT descendant_concept_id AS cid FROM concept_ancestor
                WHERE ancestor_concept_id IN (SELECT cid FROM disease)),
cohort AS (
  SELECT p.person_id, min(c.START) AS index_date
  FROM conditions c JOIN pmap p ON c.PATIENT = p.Id JOIN snomed s ON c.CODE = s.concept_code
  WHERE s.cid IN (SELECT cid FROM descendants)
  GROUP BY p.person_id),
std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL),
facts AS (
  SELECT PATIENT, 'condition' AS domain, 'SNOMED' AS vocabulary_id, CODE, START AS day FROM conditions
  UNION ALL SELECT PATIENT, 'drug', 'RxNorm', CODE, CAST(START AS DATE) FROM medications
  UNION ALL SELECT PATIENT, 'procedure', 'SNOMED', CODE, CAST(START AS DATE) FROM procedures
  UNION ALL SELECT PATIENT, 'measurement', 'LOINC', CODE, CAST(DATE AS DATE) FROM observations
  WHERE TYPE IS NULL OR TYPE NOT IN ('text', 'string', 'social-history'))
SELECT c.person_id, f.domain, s.cid AS concept_id, count(*) AS n_records,
       CAST(min(date_diff('day', f.day, c.index_date)) AS INTEGER) AS days_before_index
FROM facts f JOIN pmap p ON p.Id = f.PATIENT JOIN cohort c USING (person_id)
JOIN std s ON s.vocabulary_id = f.vocabulary_id AND s.concept_code = f.CODE
WHERE f.day BETWEEN c.index_date - 365 AND c.index_date - 1
GROUP BY c.person_id, f.domain, s.cid
