-- Every transaction with what its user did strictly before it.
WITH t AS (SELECT DISTINCT * FROM ledger),
h AS (
  SELECT id, user_id, transaction_date,
    count(*) OVER p AS n_before, avg(amount) OVER p AS avg_before, stddev_samp(amount) OVER p AS std_before,
    epoch_us(transaction_date) - epoch_us(max(transaction_date) OVER p) AS gap,
    count(*) OVER d AS n_day, coalesce(sum(amount) OVER d, 0) AS sum_day
  FROM t WHERE transaction_date IS NOT NULL
  WINDOW p AS (PARTITION BY user_id ORDER BY transaction_date
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
         d AS (PARTITION BY user_id ORDER BY transaction_date
               RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
),
n AS (SELECT h.id, transaction_date AS at, username FROM h JOIN accounts a ON h.user_id = a.id WHERE username IS NOT NULL),
l AS (
  SELECT n.id, count(*) AS n_logins FROM n JOIN login_attempts e
  ON n.username = e.username AND e.attempted_at < n.at AND e.attempted_at >= n.at - INTERVAL 24 HOUR GROUP BY n.id
),
r AS (
  SELECT n.id, count(*) AS n_resets FROM n JOIN password_resets e
  ON n.username = e.username AND e.requested_at < n.at AND e.requested_at >= n.at - INTERVAL 7 DAY GROUP BY n.id
)
SELECT t.id, t.amount, t.is_fraud, hour(t.transaction_date) AS hour, coalesce(n_before, 0) AS n_before, avg_before, std_before,
       gap / 1000000 AS gap_seconds, coalesce(n_day, 0) AS n_day, coalesce(sum_day, 0) AS sum_day,
       coalesce(n_logins, 0) AS n_logins, coalesce(n_resets, 0) AS n_resets
FROM t LEFT JOIN h ON t.id = h.id LEFT JOIN l ON t.id = l.id LEFT JOIN r ON t.id = r.id
