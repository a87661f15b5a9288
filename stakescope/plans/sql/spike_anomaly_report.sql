-- The 100 largest spikes by amount, ties by id.
WITH t AS (SELECT DISTINCT * FROM ledger),
w AS (
  SELECT *, sum(amount) OVER p AS s, count(amount) OVER p AS c
  FROM t
  WINDOW p AS (PARTITION BY user_id ORDER BY transaction_date ASC NULLS FIRST, id
               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT id, user_id, amount, s::DOUBLE / c AS avg_last_3, transaction_date
FROM w WHERE c > 0 AND amount * c > 5 * s
ORDER BY amount DESC, id LIMIT 100
