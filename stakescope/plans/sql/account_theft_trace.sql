-- Every spike with the last login attempt and password reset before it.
WITH t AS (SELECT DISTINCT * FROM ledger),
w AS (
  SELECT *, sum(amount) OVER p AS s, count(amount) OVER p AS c
  FROM t
  WINDOW p AS (PARTITION BY user_id ORDER BY transaction_date ASC NULLS FIRST, id
               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
sp AS (SELECT w.id, user_id, amount, transaction_date, username FROM w LEFT JOIN accounts ON accounts.id = user_id WHERE c > 0 AND amount * c > 5 * s),
l AS (
  SELECT sp.id, max(row(attempted_at, attempt_id)) AS e
  FROM sp JOIN login_attempts a ON a.username = sp.username AND attempted_at <= transaction_date GROUP BY sp.id
),
r AS (
  SELECT sp.id, max(row(requested_at, reset_id)) AS e
  FROM sp JOIN password_resets a ON a.username = sp.username AND requested_at <= transaction_date GROUP BY sp.id
)
SELECT sp.id, user_id, amount, transaction_date, l.e[2] AS attempt_id, l.e[1] AS attempted_at, r.e[2] AS reset_id, r.e[1] AS requested_at
FROM sp LEFT JOIN l ON l.id = sp.id LEFT JOIN r ON r.id = sp.id
