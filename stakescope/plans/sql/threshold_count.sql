-- Number of distinct transactions with an amount strictly above 4000.00.
SELECT count(*)::BIGINT AS n_above FROM (SELECT DISTINCT * FROM ledger WHERE amount > 4000.00)
