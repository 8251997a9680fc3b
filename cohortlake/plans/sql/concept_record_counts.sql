-- Records and distinct persons per mapped event table and main concept.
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
, hop AS (
  SELECT s.code, CASE WHEN s.sid IS NULL THEN 0 WHEN r.concept_id_1 IS NULL THEN s.sid
              WHEN EXISTS (SELECT 1 FROM concept t WHERE t.concept_id = r.concept_id_2 AND t.standard_concept = 'S')
              THEN r.concept_id_2 ELSE 0 END AS target_id
  FROM (SELECT c.code, (SELECT cid FROM std WHERE vocabulary_id = 'Visit' AND concept_code = c.code) AS sid
        FROM (SELECT DISTINCT CODE AS code FROM encounters WHERE CODE IS NOT NULL) c) s
  LEFT JOIN concept_relationship r ON r.concept_id_1 = s.sid AND r.relationship_id = 'Maps to'),
facts AS (
  SELECT 'condition_occurrence' AS table_name, p.person_id, coalesce(x.cid, 0) AS concept_id
  FROM conditions c JOIN pmap p ON p.Id = c.PATIENT LEFT JOIN std x ON x.vocabulary_id = 'SNOMED' AND x.concept_code = c.CODE
  UNION ALL
  SELECT 'drug_exposure', p.person_id, coalesce(x.cid, 0)
  FROM medications c JOIN pmap p ON p.Id = c.PATIENT LEFT JOIN std x ON x.vocabulary_id = 'RxNorm' AND x.concept_code = c.CODE
  UNION ALL
  SELECT 'procedure_occurrence', p.person_id, coalesce(x.cid, 0)
  FROM procedures c JOIN pmap p ON p.Id = c.PATIENT LEFT JOIN std x ON x.vocabulary_id = 'SNOMED' AND x.concept_code = c.CODE
  UNION ALL
  SELECT 'measurement', person_id, measurement_concept_id FROM meas
  UNION ALL
  SELECT 'observation', p.person_id, coalesce(x.cid, 0)
  FROM observations c JOIN pmap p ON p.Id = c.PATIENT LEFT JOIN std x ON x.vocabulary_id = 'LOINC' AND x.concept_code = c.CODE
  WHERE c.TYPE IN ('text', 'string', 'social-history')
  UNION ALL
  SELECT 'visit_occurrence', p.person_id, coalesce(h.target_id, 0)
  FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY Id) = 1) e
  JOIN pmap p ON p.Id = e.PATIENT LEFT JOIN hop h ON h.code = e.CODE)
SELECT table_name, CAST(concept_id AS BIGINT) AS concept_id, count(*) AS n_records, count(DISTINCT person_id) AS n_persons
FROM facts GROUP BY ALL
