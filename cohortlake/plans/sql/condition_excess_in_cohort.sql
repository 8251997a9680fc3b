-- Members with each condition against the number expected from others of their birth year and gender.
WITH snomed AS (SELECT concept_code, min(concept_id) AS cid FROM concept
                WHERE standard_concept = 'S' AND vocabulary_id = 'SNOMED' GROUP BY concept_code),
above AS (SELECT ancestor_concept_id AS c, descendant_concept_id AS d FROM concept_ancestor UNION SELECT cid, cid FROM snomed),
held AS (SELECT DISTINCT PATIENT AS Id, a.c FROM conditions JOIN snomed ON CODE = concept_code JOIN above a ON a.d = cid),
members AS (SELECT DISTINCT PATIENT AS Id FROM conditions JOIN snomed ON CODE = concept_code
            JOIN concept_ancestor ON descendant_concept_id = cid
            WHERE ancestor_concept_id = (SELECT cid FROM snomed WHERE concept_code = '69896004')),
people AS (SELECT Id, lower(any_value(GENDER)) AS g, year(any_value(BIRTHDATE)) AS y, Id IN (SELECT Id FROM members) AS member
           FROM patients WHERE GENDER IS NOT NULL AND BIRTHDATE IS NOT NULL GROUP BY Id),
sizes AS (SELECT g, y, count(*) FILTER (member) AS m, count(*) FILTER (NOT member) AS o FROM people GROUP BY g, y HAVING o > 0),
counts AS (SELECT c, g, y, count(*) FILTER (member) AS m_with, count(*) FILTER (NOT member) AS o_with
           FROM held JOIN people USING (Id) GROUP BY c, g, y),
totals AS (SELECT c, sum(m_with) AS n_with, sum(m * o_with / o) AS expected FROM counts JOIN sizes USING (g, y) GROUP BY c)
SELECT c AS condition_concept_id, CAST(n_with AS BIGINT) AS n_with, (SELECT CAST(sum(m) AS BIGINT) FROM sizes) AS n_members,
       expected, n_with / nullif(expected, 0) AS ratio
FROM totals WHERE n_with > 0
