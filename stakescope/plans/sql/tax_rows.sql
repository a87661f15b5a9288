-- A 19% tax on every distinct transaction amount.
SELECT id, amount, amount::DOUBLE * 0.19 AS tax FROM (SELECT DISTINCT * FROM ledger)
