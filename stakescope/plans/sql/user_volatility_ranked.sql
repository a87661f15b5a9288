-- Sample deviation of amount per user, ranked from most to least volatile by exact sums of cents.
WITH sums AS (
  SELECT user_id, stddev_samp(amount::DOUBLE) AS std, count(amount)::HUGEINT AS n,
         sum((amount * 100)::HUGEINT)::HUGEINT AS total, sum((amount * 100)::HUGEINT * (amount * 100)::HUGEINT)::HUGEINT AS squares
  FROM (SELECT DISTINCT * FROM ledger) GROUP BY user_id
), parts AS (
  SELECT user_id, std, n * squares - total * total AS above, nullif(n * (n - 1), 0) AS below FROM sums
)
SELECT user_id, std,
       row_number() OVER (ORDER BY above // below DESC NULLS LAST, (above % below) * 1000000000000000000 // below DESC NULLS LAST,
                          user_id ASC NULLS LAST)::BIGINT AS rank
FROM parts
