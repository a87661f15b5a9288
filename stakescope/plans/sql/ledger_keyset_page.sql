-- The 25 distinct transactions with the smallest ids.
SELECT * FROM (SELECT DISTINCT * FROM ledger) ORDER BY id LIMIT 25
