-- Episodes of small transactions that add up to more than 4500 within 24 hours.
WITH t AS (
  SELECT DISTINCT * FROM ledger
  WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0 AND amount <= 4500
),
w AS (
  SELECT *, sum(amount) OVER (PARTITION BY user_id ORDER BY transaction_date
                              RANGE BETWEEN CURRENT ROW AND INTERVAL 24 HOUR FOLLOWING) AS total
  FROM t
),
-- The end of the latest suspicious span that began before or at, and strictly before, each transaction.
s AS (
  SELECT *,
    max(CASE WHEN total > 4500 THEN transaction_date + INTERVAL 24 HOUR END) OVER (
      PARTITION BY user_id ORDER BY transaction_date RANGE UNBOUNDED PRECEDING) AS reach,
    max(CASE WHEN total > 4500 THEN transaction_date + INTERVAL 24 HOUR END) OVER (
      PARTITION BY user_id ORDER BY transaction_date
      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS earlier
  FROM w
),
e AS (
  SELECT *, max(CASE WHEN total > 4500 AND (earlier IS NULL OR earlier < transaction_date) THEN transaction_date END) OVER (
    PARTITION BY user_id ORDER BY transaction_date RANGE UNBOUNDED PRECEDING) AS first_at
  FROM s WHERE reach >= transaction_date
)
SELECT user_id, first_at, max(transaction_date) AS last_at, count(*) AS n_transactions,
       sum(amount) AS total_amount, max(total) AS peak_amount
FROM e GROUP BY user_id, first_at
