-- Every claim's charges, payment and balance.
WITH charges AS (
  SELECT ENCOUNTER, BASE_COST AS amount FROM (SELECT DISTINCT * FROM procedures)
  UNION ALL SELECT ENCOUNTER, TOTALCOST FROM (SELECT DISTINCT * FROM medications)),
sums AS (SELECT ENCOUNTER, sum(amount) AS charged, count(*) AS n FROM charges GROUP BY ENCOUNTER),
claims AS (
  SELECT e.Id AS claim_id, coalesce(s.charged, 0) AS charged, coalesce(e.PAYER_COVERAGE, 0) AS paid,
         coalesce(s.n, 0) + 1 AS n
  FROM (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY Id) = 1) e
  LEFT JOIN sums s ON s.ENCOUNTER = e.Id)
SELECT claim_id, charged, paid, charged - paid AS balance, n AS n_transactions,
       CASE WHEN charged = paid THEN 'settled' WHEN charged > paid THEN 'open' ELSE 'overpaid' END AS outcome
FROM claims
