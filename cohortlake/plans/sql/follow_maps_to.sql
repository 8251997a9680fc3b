-- Each encounter type code to a visit concept through one 'Maps to' hop.
WITH codes AS (SELECT DISTINCT CODE AS code FROM encounters WHERE CODE IS NOT NULL),
src AS (SELECT c.code, (SELECT min(concept_id) FROM concept x WHERE x.standard_concept = 'S'
                        AND x.vocabulary_id = 'Visit' AND x.concept_code = c.code) AS sid FROM codes c)
SELECT s.code, coalesce(s.sid, 0) AS visit_source_concept_id,
       CASE WHEN s.sid IS NULL THEN 0 WHEN r.concept_id_1 IS NULL THEN s.sid
            WHEN EXISTS (SELECT 1 FROM concept t WHERE t.concept_id = r.concept_id_2 AND t.standard_concept = 'S')
            THEN r.concept_id_2 ELSE 0 END AS visit_concept_id
FROM src s LEFT JOIN concept_relationship r ON r.concept_id_1 = s.sid AND r.relationship_id = 'Maps to'
