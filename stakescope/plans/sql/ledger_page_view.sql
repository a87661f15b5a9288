-- The first page of 25 distinct transactions in id order.
SELECT * FROM (SELECT DISTINCT * FROM ledger) ORDER BY id LIMIT 25
