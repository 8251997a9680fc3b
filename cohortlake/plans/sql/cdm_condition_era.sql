-- Condition eras per person and concept, occurrences at most 30 days apart.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
vmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id FROM (SELECT DISTINCT Id FROM encounters) t),
std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL)
, occ AS (SELECT p.person_id, s2.cid AS condition_concept_id, c.START AS s,
                 greatest(coalesce(c.STOP, c.START + INTERVAL 1 DAY), c.START) AS e
          FROM conditions c JOIN pmap p ON p.Id = c.PATIENT
          JOIN std s2 ON s2.vocabulary_id = 'SNOMED' AND s2.concept_code = c.CODE),
marked AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR s > max(e) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 DAY
                           THEN 1 ELSE 0 END AS opens
           FROM occ WINDOW w AS (PARTITION BY person_id, condition_concept_id ORDER BY s, e)),
grouped AS (SELECT *, sum(opens) OVER (PARTITION BY person_id, condition_concept_id ORDER BY s, e
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM marked)
SELECT person_id, condition_concept_id, CAST(min(s) AS DATE) AS condition_era_start_date,
       CAST(max(e) AS DATE) AS condition_era_end_date, count(*) AS condition_occurrence_count
FROM grouped GROUP BY person_id, condition_concept_id, g
