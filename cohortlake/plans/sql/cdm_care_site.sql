-- One care site per organisation.
SELECT row_number() OVER (ORDER BY Id) AS care_site_id, NAME AS care_site_name, Id AS care_site_source_value
FROM organizations
