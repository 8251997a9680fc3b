-- Row counts of the nine model tables written by the load.
WITH pmap AS (SELECT DISTINCT Id FROM patients),
std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL),
visit_src AS (SELECT concept_code, cid FROM std WHERE vocabulary_id = 'Visit'),
maps AS (SELECT concept_id_1, count(*) AS n FROM concept_relationship WHERE relationship_id = 'Maps to' GROUP BY 1),
visits AS (SELECT sum(CASE WHEN m.n IS NULL THEN 1 ELSE m.n END) AS n
           FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY Id) = 1) e
           LEFT JOIN visit_src v ON v.concept_code = e.CODE LEFT JOIN maps m ON m.concept_id_1 = v.cid
           WHERE e.PATIENT IN (SELECT Id FROM pmap)),
cdm AS (
  SELECT 'person' AS table_name, count(*) AS row_count FROM pmap
  UNION ALL SELECT 'observation_period', count(*) FROM pmap
  UNION ALL SELECT 'visit_occurrence', (SELECT coalesce(n, 0) FROM visits)
  UNION ALL SELECT 'condition_occurrence', count(*) FROM conditions WHERE PATIENT IN (SELECT Id FROM pmap)
  UNION ALL SELECT 'drug_exposure', count(*) FROM medications WHERE PATIENT IN (SELECT Id FROM pmap)
  UNION ALL SELECT 'measurement', count(*) FROM observations WHERE PATIENT IN (SELECT Id FROM pmap)
    AND (TYPE IS NULL OR TYPE NOT IN ('text', 'string', 'social-history'))
  UNION ALL SELECT 'procedure_occurrence', count(*) FROM procedures WHERE PATIENT IN (SELECT Id FROM pmap)
  UNION ALL SELECT 'observation', count(*) FROM observations WHERE PATIENT IN (SELECT Id FROM pmap)
    AND TYPE IN ('text', 'string', 'social-history')
  UNION ALL SELECT 'death', count(DISTINCT Id) FROM patients WHERE DEATHDATE IS NOT NULL)
SELECT table_name, row_count FROM cdm
