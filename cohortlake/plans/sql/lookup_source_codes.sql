-- Every distinct source code per extract with its standard concept and row count.
WITH std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL),
src AS (
  SELECT 'conditions' AS table_name, 'SNOMED' AS vocabulary_id, CODE AS source_code FROM conditions
  UNION ALL SELECT 'procedures', 'SNOMED', CODE FROM procedures
  UNION ALL SELECT 'medications', 'RxNorm', CODE FROM medications
  UNION ALL SELECT 'observations', 'LOINC', CODE FROM observations
  UNION ALL SELECT 'observations_units', 'UCUM', UNITS FROM observations)
SELECT s.table_name, s.vocabulary_id, s.source_code, coalesce(any_value(x.cid), 0) AS concept_id, count(*) AS n_rows
FROM src s LEFT JOIN std x ON x.vocabulary_id = s.vocabulary_id AND x.concept_code = s.source_code
WHERE s.source_code IS NOT NULL GROUP BY s.table_name, s.vocabulary_id, s.source_code
