-- Mean and total of the 19% tax, and the number of taxed amounts.
WITH t AS (SELECT amount::DOUBLE * 0.19 AS tax FROM (SELECT DISTINCT * FROM ledger))
SELECT avg(tax) AS avg_tax, sum(tax) AS total_tax, count(tax)::BIGINT AS n_rows FROM t
