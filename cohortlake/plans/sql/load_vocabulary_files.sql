-- Rows read, loaded and rejected per vocabulary table.
SELECT 'concept_ancestor' AS table_name, count(*) AS rows_read, count(*) AS rows_loaded, 0 AS rows_rejected FROM concept_ancestor
UNION ALL SELECT 'concept', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM (
  SELECT coalesce(regexp_matches(valid_start_date, '^[0-9]{8}$') AND try_strptime(valid_start_date, '%Y%m%d') IS NOT NULL, FALSE)
     AND coalesce(regexp_matches(valid_end_date, '^[0-9]{8}$') AND try_strptime(valid_end_date, '%Y%m%d') IS NOT NULL, FALSE) AS ok FROM concept)
UNION ALL SELECT 'concept_relationship', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM (
  SELECT coalesce(regexp_matches(valid_start_date, '^[0-9]{8}$') AND try_strptime(valid_start_date, '%Y%m%d') IS NOT NULL, FALSE)
     AND coalesce(regexp_matches(valid_end_date, '^[0-9]{8}$') AND try_strptime(valid_end_date, '%Y%m%d') IS NOT NULL, FALSE) AS ok FROM concept_relationship)
UNION ALL SELECT 'drug_strength', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM (
  SELECT coalesce(regexp_matches(valid_start_date, '^[0-9]{8}$') AND try_strptime(valid_start_date, '%Y%m%d') IS NOT NULL, FALSE)
     AND coalesce(regexp_matches(valid_end_date, '^[0-9]{8}$') AND try_strptime(valid_end_date, '%Y%m%d') IS NOT NULL, FALSE) AS ok FROM drug_strength)
