-- Mean and sample deviation of the amounts of distinct transactions.
WITH t AS (SELECT DISTINCT * FROM ledger)
SELECT count(amount)::BIGINT AS n_amounts,
       sum(amount)::DOUBLE / nullif(count(amount), 0) AS mean,
       stddev_samp(amount::DOUBLE) AS std
FROM t
