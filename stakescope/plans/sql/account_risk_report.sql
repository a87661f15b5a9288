-- Accounts and other users ranked by their number of anomalies.
WITH flags AS (
WITH t AS (SELECT DISTINCT * FROM ledger),
s AS (SELECT sum(amount)::DOUBLE / nullif(count(amount), 0) AS mean, stddev_samp(amount::DOUBLE) AS std FROM t),
w AS (
  SELECT t.*, sum(amount) OVER p AS sm, count(amount) OVER p AS c
  FROM t
  WINDOW p AS (PARTITION BY user_id ORDER BY transaction_date ASC NULLS FIRST, id
               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
z AS (SELECT w.*, CASE WHEN std <> 0 THEN abs(amount::DOUBLE - mean) / std END AS z_score FROM w, s)
SELECT id, user_id, amount, z_score, coalesce(z_score > 3, false) AS z_outlier,
       CASE WHEN c > 0 THEN sm::DOUBLE / c END AS avg_last_3,
       coalesce(c > 0 AND amount * c > 5 * sm, false) AS spike, is_fraud
FROM z
),
u AS (
  SELECT user_id, count(*) AS n, sum(amount) AS total, count(*) FILTER (z_outlier) AS o, count(*) FILTER (spike) AS s,
         count(*) FILTER (z_outlier OR spike) AS a, count(*) FILTER (is_fraud) AS f
  FROM flags WHERE user_id IS NOT NULL GROUP BY user_id
),
r AS (
  SELECT coalesce(u.user_id, accounts.id) AS user_id, username, role, coalesce(n, 0) AS n_transactions,
         coalesce(total, 0) AS total_amount, coalesce(o, 0) AS n_outliers, coalesce(s, 0) AS n_spikes,
         coalesce(a, 0) AS n_anomalies, coalesce(f, 0) AS n_flagged
  FROM u FULL JOIN accounts ON accounts.id = u.user_id
)
SELECT *, row_number() OVER (ORDER BY n_anomalies DESC, user_id) AS rank FROM r
