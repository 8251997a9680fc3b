-- One person row per distinct patient.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
vmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id FROM (SELECT DISTINCT Id FROM encounters) t),
std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL)
, p AS (SELECT x.*, m.person_id FROM (SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY Id) = 1) x
        JOIN pmap m ON m.Id = x.Id)
SELECT p.person_id,
       CAST(coalesce((SELECT cid FROM std WHERE vocabulary_id = 'Gender' AND concept_code = p.GENDER), 0) AS INTEGER) AS gender_concept_id,
       CAST(year(p.BIRTHDATE) AS INTEGER) AS year_of_birth, CAST(month(p.BIRTHDATE) AS INTEGER) AS month_of_birth,
       CAST(day(p.BIRTHDATE) AS INTEGER) AS day_of_birth, CAST(p.BIRTHDATE AS TIMESTAMP) AS birth_datetime,
       CAST(coalesce((SELECT cid FROM std WHERE vocabulary_id = 'Race' AND concept_code = p.RACE), 0) AS INTEGER) AS race_concept_id,
       CAST(coalesce((SELECT cid FROM std WHERE vocabulary_id = 'Ethnicity' AND concept_code = p.ETHNICITY), 0) AS INTEGER) AS ethnicity_concept_id,
       p.GENDER AS gender_source_value, p.RACE AS race_source_value, p.ETHNICITY AS ethnicity_source_value,
       p.Id AS person_source_value
FROM p
