-- Measurement value profile per concept and unit.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
vmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id FROM (SELECT DISTINCT Id FROM encounters) t),
std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL)
,
meas AS (SELECT p.person_id, CAST(coalesce(l.cid, 0) AS INTEGER) AS measurement_concept_id,
                CAST(coalesce(u.cid, 0) AS INTEGER) AS unit_concept_id,
                CASE WHEN regexp_matches(regexp_replace(o.VALUE, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$')
                     THEN TRY_CAST(regexp_replace(o.VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value_as_number
         FROM observations o JOIN pmap p ON p.Id = o.PATIENT
         LEFT JOIN std l ON l.vocabulary_id = 'LOINC' AND l.concept_code = o.CODE
         LEFT JOIN std u ON u.vocabulary_id = 'UCUM' AND u.concept_code = o.UNITS
         WHERE o.TYPE IS NULL OR o.TYPE NOT IN ('text', 'string', 'social-history'))
SELECT measurement_concept_id, unit_concept_id, count(*) AS n_rows, count(value_as_number) AS n_numeric,
       min(value_as_number) AS min_value, max(value_as_number) AS max_value, avg(value_as_number) AS mean_value
FROM meas GROUP BY ALL
