-- Global z-score of every distinct transaction.
WITH t AS (SELECT DISTINCT * FROM ledger),
s AS (SELECT sum(amount)::DOUBLE / nullif(count(amount), 0) AS mean, stddev_samp(amount::DOUBLE) AS std FROM t)
SELECT id, amount, mean, std,
       CASE WHEN std <> 0 THEN abs(amount::DOUBLE - mean) / std END AS z_score
FROM t, s
