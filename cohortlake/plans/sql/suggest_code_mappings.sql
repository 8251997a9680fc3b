-- The five standard concepts most similar in name to each source code that maps to none, comparing all with all.
WITH std AS (
  SELECT vocabulary_id, concept_id, concept_code, trim(regexp_replace(lower(concept_name), '\s+', ' ', 'g')) AS name
  FROM concept WHERE standard_concept = 'S'),
recorded AS (
  SELECT 'conditions' AS table_name, 'SNOMED' AS vocabulary_id, CODE, min(DESCRIPTION) AS source_name FROM conditions GROUP BY CODE
  UNION ALL SELECT 'procedures', 'SNOMED', CODE, min(DESCRIPTION) FROM procedures GROUP BY CODE
  UNION ALL SELECT 'medications', 'RxNorm', CODE, min(DESCRIPTION) FROM medications GROUP BY CODE),
codes AS (
  SELECT *, trim(regexp_replace(lower(source_name), '\s+', ' ', 'g')) AS name FROM recorded r
  WHERE NOT EXISTS (SELECT 1 FROM std s WHERE s.vocabulary_id = r.vocabulary_id AND s.concept_code = r.CODE)),
concept_parts AS (
  SELECT DISTINCT vocabulary_id, concept_id, substr(name, i, 3) AS part
  FROM (SELECT *, unnest(range(1, greatest(length(name) - 2, 1) + 1)) AS i FROM std WHERE name <> '') x),
code_parts AS (
  SELECT DISTINCT table_name, vocabulary_id, CODE, source_name, substr(name, i, 3) AS part
  FROM (SELECT *, unnest(range(1, greatest(length(name) - 2, 1) + 1)) AS i FROM codes WHERE name <> '') x),
sizes AS (SELECT vocabulary_id, count(DISTINCT concept_id) AS size FROM concept_parts GROUP BY 1),
counts AS (SELECT vocabulary_id, part, count(*) AS n FROM concept_parts GROUP BY 1, 2),
weighed_concepts AS (SELECT p.*, ln((size + 1) / n) AS weight FROM concept_parts p JOIN counts USING (vocabulary_id, part) JOIN sizes USING (vocabulary_id)),
weighed_codes AS (SELECT p.*, ln((size + 1) / coalesce(n, 1)) AS weight FROM code_parts p LEFT JOIN counts USING (vocabulary_id, part) JOIN sizes USING (vocabulary_id)),
concept_totals AS (SELECT concept_id, sum(weight) AS total FROM weighed_concepts GROUP BY 1),
code_totals AS (SELECT table_name, CODE, sum(weight) AS total FROM weighed_codes GROUP BY 1, 2),
shared AS (
  SELECT a.table_name, a.CODE, a.source_name, b.concept_id, sum(a.weight) AS shared
  FROM weighed_codes a JOIN weighed_concepts b USING (vocabulary_id, part) GROUP BY ALL),
scored AS (
  SELECT s.table_name, s.CODE AS source_code, s.source_name, s.concept_id, shared / (a.total + b.total - shared) AS similarity
  FROM shared s JOIN code_totals a USING (table_name, CODE) JOIN concept_totals b USING (concept_id))
SELECT *, row_number() OVER (PARTITION BY table_name, source_code ORDER BY round(similarity, 12) DESC, concept_id) AS rank
FROM scored QUALIFY rank <= 5
