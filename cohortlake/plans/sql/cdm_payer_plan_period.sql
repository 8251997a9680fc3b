-- Runs of consecutive encounters with the same payer per person.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
vmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id FROM (SELECT DISTINCT Id FROM encounters) t),
std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL)
, e AS (SELECT x.*, p.person_id FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY Id) = 1) x
        JOIN pmap p ON p.Id = x.PATIENT WHERE x.PAYER IS NOT NULL),
marked AS (SELECT *, CASE WHEN lag(PAYER) OVER (PARTITION BY person_id ORDER BY START, Id) = PAYER THEN 0 ELSE 1 END AS opens FROM e),
grouped AS (SELECT *, sum(opens) OVER (PARTITION BY person_id ORDER BY START, Id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM marked)
SELECT person_id, any_value(PAYER) AS payer_source_value, CAST(min(START) AS DATE) AS payer_plan_period_start_date,
       CAST(max(START) AS DATE) AS payer_plan_period_end_date, count(*) AS n_encounters
FROM grouped GROUP BY person_id, g
