-- Patients ever diagnosed with the disease code.
SELECT DISTINCT Id FROM patients WHERE Id IN (SELECT PATIENT FROM conditions WHERE CODE IN ('69896004'))
