-- Every code to its own concept.
SELECT concept_code AS source_code, vocabulary_id AS source_vocabulary_id, concept_id AS source_concept_id, standard_concept
FROM concept
