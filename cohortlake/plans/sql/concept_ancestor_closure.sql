-- Hierarchy closure with separation levels from valid 'Is a' links among standard concepts.
WITH RECURSIVE std AS (SELECT DISTINCT concept_id FROM concept WHERE standard_concept = 'S'),
edges AS (SELECT DISTINCT concept_id_1 AS child, concept_id_2 AS parent FROM concept_relationship
          WHERE relationship_id = 'Is a' AND invalid_reason IS NULL
            AND concept_id_1 IN (SELECT concept_id FROM std) AND concept_id_2 IN (SELECT concept_id FROM std)),
paths(ancestor, descendant, lvl) AS (
  SELECT parent, child, 1 FROM edges
  UNION
  SELECT e.parent, p.descendant, p.lvl + 1 FROM paths p JOIN edges e ON e.child = p.ancestor)
SELECT ancestor AS ancestor_concept_id, descendant AS descendant_concept_id,
       CAST(min(lvl) AS INTEGER) AS min_levels_of_separation, CAST(max(lvl) AS INTEGER) AS max_levels_of_separation
FROM paths GROUP BY ALL
UNION ALL
SELECT concept_id, concept_id, 0, 0 FROM std
