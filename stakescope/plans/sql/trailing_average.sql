-- Mean of the non-null amounts among each user's previous three transactions.
WITH t AS (SELECT DISTINCT * FROM ledger),
w AS (
  SELECT *,
    sum(amount) OVER p AS s, count(amount) OVER p AS c
  FROM t
  WINDOW p AS (PARTITION BY user_id ORDER BY transaction_date ASC NULLS FIRST, id
               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT id, user_id, amount, transaction_date,
       CASE WHEN c > 0 THEN s::DOUBLE / c END AS avg_last_3
FROM w
