-- The 20 most frequent unmapped source codes per extract.
WITH std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL),
src AS (
  SELECT 'conditions' AS table_name, 'SNOMED' AS vocabulary_id, CODE AS source_code FROM conditions
  UNION ALL SELECT 'procedures', 'SNOMED', CODE FROM procedures
  UNION ALL SELECT 'medications', 'RxNorm', CODE FROM medications
  UNION ALL SELECT 'observations', 'LOINC', CODE FROM observations),
flagged AS (SELECT s.table_name, s.source_code, x.cid IS NOT NULL AS mapped
            FROM src s LEFT JOIN std x ON x.vocabulary_id = s.vocabulary_id AND x.concept_code = s.source_code)
SELECT table_name, source_code, n_rows, CAST(rank AS INTEGER) AS rank FROM (
  SELECT table_name, source_code, count(*) AS n_rows,
         row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, source_code) AS rank
  FROM flagged WHERE NOT mapped GROUP BY table_name, source_code) t
WHERE rank <= 20
