-- Concept rows whose YYYYMMDD dates both parse, with dates as date values.
SELECT concept_id, concept_name, domain_id, vocabulary_id, concept_class_id, standard_concept, concept_code,
       CAST(strptime(valid_start_date, '%Y%m%d') AS DATE) AS valid_start_date,
       CAST(strptime(valid_end_date, '%Y%m%d') AS DATE) AS valid_end_date, invalid_reason
FROM concept
WHERE coalesce(regexp_matches(valid_start_date, '^[0-9]{8}$') AND try_strptime(valid_start_date, '%Y%m%d') IS NOT NULL, FALSE)
  AND coalesce(regexp_matches(valid_end_date, '^[0-9]{8}$') AND try_strptime(valid_end_date, '%Y%m%d') IS NOT NULL, FALSE)
