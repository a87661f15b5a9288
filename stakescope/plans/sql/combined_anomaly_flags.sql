-- Both detectors' flags for every distinct transaction beside the stored flag.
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
