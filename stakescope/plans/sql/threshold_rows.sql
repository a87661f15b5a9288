-- Distinct transactions with an amount strictly above 4000.00.
SELECT DISTINCT * FROM ledger WHERE amount > 4000.00
