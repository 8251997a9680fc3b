-- Vocabulary defects that change mapping results.
WITH s AS (SELECT * FROM concept WHERE standard_concept = 'S'),
bad AS (SELECT * FROM concept WHERE NOT (
  coalesce(regexp_matches(valid_start_date, '^[0-9]{8}$') AND try_strptime(valid_start_date, '%Y%m%d') IS NOT NULL, FALSE)
  AND coalesce(regexp_matches(valid_end_date, '^[0-9]{8}$') AND try_strptime(valid_end_date, '%Y%m%d') IS NOT NULL, FALSE)))
SELECT 'duplicate_standard_code' AS "check", (SELECT count(*) FROM (SELECT vocabulary_id, concept_code FROM s GROUP BY ALL HAVING count(*) >= 2)) AS n
UNION ALL SELECT 'missing_self_ancestor', (SELECT count(*) FROM s WHERE concept_id NOT IN (
  SELECT ancestor_concept_id FROM concept_ancestor WHERE ancestor_concept_id = descendant_concept_id))
UNION ALL SELECT 'maps_to_nonstandard', (SELECT count(*) FROM concept_relationship WHERE relationship_id = 'Maps to'
  AND concept_id_2 NOT IN (SELECT concept_id FROM s))
UNION ALL SELECT 'bad_valid_date', (SELECT count(*) FROM bad)
UNION ALL SELECT 'empty_name', (SELECT count(*) FROM concept WHERE concept_name IS NULL OR concept_name = '')
