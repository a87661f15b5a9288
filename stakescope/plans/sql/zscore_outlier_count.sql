-- Number of z-score outliers, before any display limit.
WITH t AS (SELECT DISTINCT * FROM ledger),
s AS (SELECT sum(amount)::DOUBLE / nullif(count(amount), 0) AS mean, stddev_samp(amount::DOUBLE) AS std FROM t),
z AS (SELECT CASE WHEN std <> 0 THEN abs(amount::DOUBLE - mean) / std END AS z_score FROM t, s)
SELECT count(*)::BIGINT AS n_outliers FROM z WHERE z_score > 3
