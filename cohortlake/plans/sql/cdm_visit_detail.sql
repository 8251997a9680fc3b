-- Every encounter as a visit detail with its rolled-up visit and predecessor.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
vmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id FROM (SELECT DISTINCT Id FROM encounters) t),
std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL)
, iv AS (SELECT e.Id, e.START, e.STOP, e.PATIENT, v.visit_occurrence_id, p.person_id,
                lower(trim(e.ENCOUNTERCLASS)) AS cls, CAST(e.START AS DATE) AS s,
                CASE WHEN e.STOP IS NULL OR e.STOP < e.START THEN CAST(e.START AS DATE) ELSE CAST(e.STOP AS DATE) END AS e
         FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY Id) = 1) e
         JOIN pmap p ON p.Id = e.PATIENT JOIN vmap v ON v.Id = e.Id),
marked AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR s > max(e) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 1 DAY
                           THEN 1 ELSE 0 END AS opens
           FROM iv WINDOW w AS (PARTITION BY PATIENT, cls ORDER BY s, e, Id)),
grouped AS (SELECT *, sum(opens) OVER (PARTITION BY PATIENT, cls ORDER BY s, e, Id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM marked)
SELECT visit_occurrence_id AS visit_detail_id, person_id, s AS visit_detail_start_date,
       CAST(STOP AS DATE) AS visit_detail_end_date,
       min(visit_occurrence_id) OVER (PARTITION BY PATIENT, cls, g) AS parent_visit_id,
       lag(visit_occurrence_id) OVER (PARTITION BY person_id ORDER BY START, Id) AS preceding_visit_detail_id
FROM grouped
