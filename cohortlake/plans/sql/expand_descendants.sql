-- Descendants of each resolved study concept.
WITH codes(code) AS (VALUES ('69896004'), ('49601007'), ('64859006'), ('35489007'), ('73211009')),
roots AS (SELECT c.code, (SELECT min(concept_id) FROM concept x WHERE x.standard_concept = 'S'
                          AND x.vocabulary_id = 'SNOMED' AND x.concept_code = c.code) AS cid FROM codes c)
SELECT DISTINCT r.code AS root_code, r.cid AS root_concept_id, a.descendant_concept_id
FROM roots r JOIN concept_ancestor a ON a.ancestor_concept_id = r.cid
