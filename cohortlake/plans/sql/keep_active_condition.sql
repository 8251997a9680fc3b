-- Patients with the disease code active on 2026-12-31.
SELECT DISTINCT Id FROM patients WHERE Id IN (
  SELECT PATIENT FROM conditions WHERE CODE IN ('69896004') AND START <= DATE '2026-12-31'
    AND (STOP IS NULL OR STOP > DATE '2026-12-31'))
