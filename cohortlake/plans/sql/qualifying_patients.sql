-- Distinct patients with a condition row of exactly the disease code.
SELECT DISTINCT PATIENT AS patient FROM conditions WHERE CODE = '69896004'
