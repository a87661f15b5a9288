-- Size, mean and sample deviation of the segments of the default centres.
WITH a AS (
  SELECT amount, ((amount > 275)::INT + (amount > 2750)::INT)::INTEGER AS cluster
  FROM (SELECT DISTINCT * FROM ledger) WHERE amount IS NOT NULL
)
SELECT cluster, count(*)::BIGINT AS n_rows, sum(amount)::DOUBLE / count(*) AS avg_amount,
       stddev_samp(amount::DOUBLE) AS std_dev
FROM a GROUP BY cluster ORDER BY avg_amount
