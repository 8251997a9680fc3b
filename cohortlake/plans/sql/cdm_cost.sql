-- Charged, payer-paid and patient-paid amounts per mapped visit.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
vmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id FROM (SELECT DISTINCT Id FROM encounters) t),
std AS (SELECT vocabulary_id, concept_code, min(concept_id) AS cid FROM concept WHERE standard_concept = 'S' GROUP BY ALL)
SELECT DISTINCT v.visit_occurrence_id AS cost_event_id, 'Visit' AS cost_domain_id, e.TOTAL_CLAIM_COST AS total_charge,
       e.PAYER_COVERAGE AS paid_by_payer, CAST(e.TOTAL_CLAIM_COST - e.PAYER_COVERAGE AS DECIMAL(15, 2)) AS paid_by_patient
FROM encounters e JOIN vmap v ON v.Id = e.Id WHERE e.PATIENT IN (SELECT Id FROM pmap)
