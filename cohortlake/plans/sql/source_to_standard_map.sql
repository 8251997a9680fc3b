-- Every code to its valid standard targets through 'Maps to' links.
SELECT DISTINCT s.concept_code AS source_code, s.vocabulary_id AS source_vocabulary_id, s.concept_id AS source_concept_id,
       t.concept_id AS target_concept_id, t.vocabulary_id AS target_vocabulary_id
FROM concept_relationship r JOIN concept s ON s.concept_id = r.concept_id_1
JOIN concept t ON t.concept_id = r.concept_id_2
WHERE r.relationship_id = 'Maps to' AND r.invalid_reason IS NULL AND t.standard_concept = 'S' AND t.invalid_reason IS NULL
