-- One provider row per provider, linked to its care site.
WITH sites AS (SELECT Id, row_number() OVER (ORDER BY Id) AS care_site_id FROM organizations)
SELECT row_number() OVER (ORDER BY p.Id) AS provider_id, p.NAME AS provider_name, s.care_site_id,
       p.SPECIALITY AS specialty_source_value, p.GENDER AS gender_source_value, p.Id AS provider_source_value
FROM providers p LEFT JOIN sites s ON s.Id = p.ORGANIZATION
