-- Encounters of known patients as visits, concept through one 'Maps to' hop.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
vmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id FROM (SELECT DISTINCT Id FROM encounters) t),
std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL)
, e AS (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY Id) = 1),
hop AS (
  SELECT s.code, coalesce(s.sid, 0) AS source_id,
         CASE WHEN s.sid IS NULL THEN 0 WHEN r.concept_id_1 IS NULL THEN s.sid
              WHEN EXISTS (SELECT 1 FROM concept t WHERE t.concept_id = r.concept_id_2 AND t.standard_concept = 'S')
              THEN r.concept_id_2 ELSE 0 END AS target_id
  FROM (SELECT c.code, (SELECT cid FROM std WHERE vocabulary_id = 'Visit' AND concept_code = c.code) AS sid
        FROM (SELECT DISTINCT CODE AS code FROM encounters WHERE CODE IS NOT NULL) c) s
  LEFT JOIN concept_relationship r ON r.concept_id_1 = s.sid AND r.relationship_id = 'Maps to')
SELECT v.visit_occurrence_id, p.person_id, CAST(coalesce(h.target_id, 0) AS INTEGER) AS visit_concept_id,
       CAST(e.START AS DATE) AS visit_start_date, CAST(e.STOP AS DATE) AS visit_end_date,
       32817 AS visit_type_concept_id, e.CODE AS visit_source_value,
       CAST(coalesce(h.source_id, 0) AS INTEGER) AS visit_source_concept_id
FROM e JOIN vmap v ON v.Id = e.Id JOIN pmap p ON p.Id = e.PATIENT LEFT JOIN hop h ON h.code = e.CODE
