-- Distinct transactions with a global z-score strictly above 3.
WITH t AS (SELECT DISTINCT * FROM ledger),
s AS (SELECT sum(amount)::DOUBLE / nullif(count(amount), 0) AS mean, stddev_samp(amount::DOUBLE) AS std FROM t),
z AS (SELECT t.*, CASE WHEN std <> 0 THEN abs(amount::DOUBLE - mean) / std END AS z_score FROM t, s)
SELECT id, user_id, amount, transaction_date, z_score FROM z WHERE z_score > 3
