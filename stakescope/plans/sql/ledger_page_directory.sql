-- The id range of every page of 25 transactions.
WITH n AS (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 25 + 1 AS page FROM (SELECT DISTINCT id FROM ledger))
SELECT page, lag(max(id)) OVER (ORDER BY page) AS after_id, min(id) AS first_id, max(id) AS last_id, count(*) AS n_rows
FROM n GROUP BY page
