-- Final running per-user figures: count and sample deviation of amounts.
SELECT user_id, count(amount)::BIGINT AS n_amounts, stddev_samp(amount::DOUBLE) AS std
FROM (SELECT DISTINCT * FROM ledger) GROUP BY user_id
