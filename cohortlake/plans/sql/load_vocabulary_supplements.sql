-- Separately delivered concepts: read, loaded, skipped for their name, rejected for their dates.
WITH checked AS (
  SELECT coalesce(concept_name <> '', false) AS named,
         coalesce(regexp_full_match(valid_start_date, '[0-9]{8}') AND try_strptime(valid_start_date, '%Y%m%d') IS NOT NULL
                  AND regexp_full_match(valid_end_date, '[0-9]{8}') AND try_strptime(valid_end_date, '%Y%m%d') IS NOT NULL,
                  false) AS dated
  FROM concept_additions)
SELECT 'concept_additions' AS table_name, count(*) AS rows_read, count(*) FILTER (named AND dated) AS rows_loaded,
       count(*) FILTER (NOT named) AS rows_skipped, count(*) FILTER (named AND NOT dated) AS rows_rejected
FROM checked
