-- Patients, encounters and the paid share of charges per payer and year.
WITH visits AS (
  SELECT *, TOTAL_CLAIM_COST IS NOT NULL AND PAYER_COVERAGE IS NOT NULL AS counted
  FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY Id) = 1)
  WHERE PATIENT IN (SELECT Id FROM patients)),
sums AS (
  SELECT PAYER AS payer_id, CAST(year(START) AS INTEGER) AS year, count(DISTINCT PATIENT) AS n_patients,
         count(*) AS n_encounters, coalesce(sum(TOTAL_CLAIM_COST) FILTER (counted), 0) AS total_charge,
         coalesce(sum(PAYER_COVERAGE) FILTER (counted), 0) AS total_paid
  FROM visits GROUP BY ALL)
SELECT s.*, p.NAME AS payer_name,
       CASE WHEN total_charge <> 0 THEN CAST(total_paid AS DOUBLE) / CAST(total_charge AS DOUBLE) END AS paid_share
FROM sums s LEFT JOIN payers p ON p.Id = s.payer_id
