-- Patients aged 45 to 120 in completed years on 2026-12-31.
SELECT Id, age FROM (
  SELECT DISTINCT Id, CAST(2026 - year(BIRTHDATE) - CASE WHEN 1231 < month(BIRTHDATE) * 100 + day(BIRTHDATE) THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM patients WHERE BIRTHDATE IS NOT NULL) t
WHERE age BETWEEN 45 AND 120
