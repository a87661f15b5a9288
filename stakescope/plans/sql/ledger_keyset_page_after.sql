-- The 25 transactions after the middle id.
WITH t AS (SELECT DISTINCT * FROM ledger), n AS (SELECT id, row_number() OVER (ORDER BY id) AS p, count(*) OVER () AS c FROM t)
SELECT * FROM t WHERE id > (SELECT id FROM n WHERE p = (c + 1) // 2) ORDER BY id LIMIT 25
