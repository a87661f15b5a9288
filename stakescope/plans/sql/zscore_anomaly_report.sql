-- The 50 highest-scoring z-score outliers, ties by id.
WITH t AS (SELECT DISTINCT * FROM ledger),
s AS (SELECT sum(amount)::DOUBLE / nullif(count(amount), 0) AS mean, stddev_samp(amount::DOUBLE) AS std FROM t),
z AS (SELECT id, amount, CASE WHEN std <> 0 THEN abs(amount::DOUBLE - mean) / std END AS z_score FROM t, s)
SELECT id, amount, z_score FROM z WHERE z_score > 3 ORDER BY z_score DESC, id LIMIT 50
