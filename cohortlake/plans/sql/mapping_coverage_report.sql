-- Share of each extract's rows whose code has a standard concept.
WITH std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL),
src AS (
  SELECT 'conditions' AS table_name, 'SNOMED' AS vocabulary_id, CODE AS source_code FROM conditions
  UNION ALL SELECT 'procedures', 'SNOMED', CODE FROM procedures
  UNION ALL SELECT 'medications', 'RxNorm', CODE FROM medications
  UNION ALL SELECT 'observations', 'LOINC', CODE FROM observations),
flagged AS (SELECT s.table_name, s.source_code, x.cid IS NOT NULL AS mapped
            FROM src s LEFT JOIN std x ON x.vocabulary_id = s.vocabulary_id AND x.concept_code = s.source_code)
SELECT table_name, count(*) AS n_rows, count(*) FILTER (WHERE mapped) AS n_mapped,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE mapped) / count(*) END AS share_mapped
FROM flagged GROUP BY table_name
