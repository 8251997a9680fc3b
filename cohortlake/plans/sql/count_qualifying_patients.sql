-- Size of the exact-code pool and whether it covers a sample of 10.
SELECT count(DISTINCT PATIENT) AS n_qualifying, count(DISTINCT PATIENT) >= 10 AS enough
FROM conditions WHERE CODE = '69896004'
