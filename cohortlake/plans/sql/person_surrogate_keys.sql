-- Dense person ids: rank of each distinct patient Id in code-point order.
SELECT Id, row_number() OVER (ORDER BY Id) AS person_id
FROM (SELECT DISTINCT Id FROM patients WHERE Id IS NOT NULL) ids
