-- Share of inpatient stays followed by another within 30 days, by year and cohort membership.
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
iv AS (SELECT e.PATIENT AS patient, lower(trim(e.ENCOUNTERCLASS)) AS encounter_class, CAST(e.START AS DATE) AS s,
                CASE WHEN e.STOP IS NULL OR e.STOP < e.START THEN CAST(e.START AS DATE) ELSE CAST(e.STOP AS DATE) END AS e
         FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY Id) = 1) e
         WHERE e.PATIENT IN (SELECT Id FROM pmap)),
marked AS (SELECT *, CASE WHEN s > max(e) OVER (PARTITION BY patient, encounter_class ORDER BY s, e
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 1 DAY
                           OR row_number() OVER (PARTITION BY patient, encounter_class ORDER BY s, e) = 1
                      THEN 1 ELSE 0 END AS opens FROM iv),
grouped AS (SELECT *, sum(opens) OVER (PARTITION BY patient, encounter_class ORDER BY s, e
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM marked),
stays AS (SELECT patient, min(s) AS s, max(e) AS e FROM grouped WHERE encounter_class = 'inpatient' GROUP BY patient, g),
flagged AS (
  SELECT year(a.e) AS year, a.patient IN (SELECT p.Id FROM cohort JOIN pmap p USING (person_id)) AS in_cohort,
         EXISTS (SELECT 1 FROM stays b WHERE b.patient = a.patient AND b.s > a.e AND b.s <= a.e + 30) AS again
  FROM stays a)
SELECT CAST(year AS INTEGER) AS year, in_cohort, count(*) AS n_stays, count(*) FILTER (again) AS n_readmitted,
       count(*) FILTER (again) / count(*) AS readmission_rate
FROM flagged GROUP BY year, in_cohort
