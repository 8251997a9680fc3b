-- Dense visit ids: rank of each distinct encounter Id in code-point order.
SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id
FROM (SELECT DISTINCT Id FROM encounters WHERE Id IS NOT NULL) ids
