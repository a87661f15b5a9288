-- Number of spikes in full and capped at the 100 a report shows.
WITH t AS (SELECT DISTINCT * FROM ledger),
w AS (
  SELECT *, sum(amount) OVER p AS s, count(amount) OVER p AS c
  FROM t
  WINDOW p AS (PARTITION BY user_id ORDER BY transaction_date ASC NULLS FIRST, id
               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
n AS (SELECT count(*)::BIGINT AS total FROM w WHERE c > 0 AND amount * c > 5 * s)
SELECT total, least(total, 100)::BIGINT AS shown FROM n
