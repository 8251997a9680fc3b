-- Inflammatory marker values of all laboratories, as sent and in one unit per marker.
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
units(code, unit, factor) AS (VALUES
  ('1988-5', 'mg/L', 1.0::DOUBLE), ('1988-5', 'mg/l', 1), ('1988-5', 'ug/mL', 1), ('1988-5', 'mg/dL', 10),
  ('1988-5', 'g/L', 1000), ('1988-5', 'nmol/L', 0.105), ('4537-7', 'mm/h', 1), ('4537-7', 'mm/hr', 1), ('4537-7', 'cm/h', 10)),
results AS (
  SELECT PATIENT, CODE, DATE, VALUE, UNITS, NULL AS LABORATORY FROM observations
  WHERE TYPE IS NULL OR TYPE NOT IN ('text', 'string', 'social-history')
  UNION ALL SELECT PATIENT, CODE, DATE, VALUE, UNITS, LABORATORY FROM outside_results),
trimmed AS (SELECT *, regexp_replace(VALUE, '^\s+|\s+$', '', 'g') AS v FROM results WHERE CODE IN ('1988-5', '4537-7')),
parsed AS (SELECT *, CASE WHEN regexp_matches(v, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$')
                          THEN TRY_CAST(v AS DOUBLE) END AS number FROM trimmed)
SELECT p.person_id, CASE r.CODE WHEN '1988-5' THEN 'C-reactive protein' ELSE 'Erythrocyte sedimentation rate' END AS marker,
       CAST(r.DATE AS DATE) AS measurement_date, r.LABORATORY AS laboratory, r.number AS value_as_number,
       r.UNITS AS unit_source_value, r.number * u.factor AS harmonised_value,
       CASE r.CODE WHEN '1988-5' THEN 'mg/L' ELSE 'mm/h' END AS target_unit
FROM parsed r JOIN pmap p ON p.Id = r.PATIENT LEFT JOIN units u ON u.code = r.CODE AND u.unit = r.UNITS
