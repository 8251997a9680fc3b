-- Product-limit estimate of survival by days since the index date.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
snomed AS (SELECT concept_code, min(concept_id) AS cid FROM concept
           WHERE standard_concept = 'S' AND vocabulary_id = 'SNOMED' GROUP BY concept_code),
disease AS (SELECT cid FROM snomed WHERE concept_code = '69896004'),
descendants AS (SELECT DISTINCT descendant_concept_id AS cid FROM concept_ancestor
                WHERE ancestor_concept_id IN (SELECT cid FROM disease)),
cohort AS (
  SELECT p.person_id, min(c.START) AS index_date
  FROM conditions c JOIN pmap p ON c.PATIENT = p.Id JOIN snomed s ON c.CODE = s.concept_code
  WHERE s.cid IN (SELECT cid FROM descendants)
  GROUP BY p.person_id),
members AS (
  SELECT date_diff('day', c.index_date, least(coalesce(p.DEATHDATE, DATE '2026-12-31'), DATE '2026-12-31')) AS t,
         coalesce(p.DEATHDATE <= DATE '2026-12-31', false) AS died
  FROM cohort c JOIN pmap m USING (person_id) JOIN (SELECT DISTINCT Id, DEATHDATE FROM patients) p ON p.Id = m.Id),
deaths AS (SELECT t, count(*) AS n_deaths FROM members WHERE died AND t >= 0 GROUP BY t),
steps AS (SELECT d.t, any_value(d.n_deaths) AS n_deaths, count(*) AS n_at_risk
          FROM deaths d JOIN members m ON m.t >= d.t GROUP BY d.t)
SELECT CAST(s.t AS INTEGER) AS days_from_index, any_value(s.n_at_risk) AS n_at_risk, any_value(s.n_deaths) AS n_deaths,
       product(1 - u.n_deaths / u.n_at_risk) AS survival
FROM steps s JOIN steps u ON u.t <= s.t GROUP BY s.t
