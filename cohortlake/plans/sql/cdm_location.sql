-- Distinct patient addresses with keys ranked by address.
SELECT row_number() OVER (ORDER BY city NULLS FIRST, state NULLS FIRST, zip NULLS FIRST) AS location_id, city, state, zip
FROM (SELECT DISTINCT CITY AS city, STATE AS state, ZIP AS zip FROM patients) t
