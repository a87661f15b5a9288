-- Monthly statement of every user, from its first month to the latest month of the ledger.
WITH t AS (
  SELECT DISTINCT * FROM ledger WHERE user_id IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL
),
m AS (
  SELECT user_id, date_trunc('month', transaction_date)::DATE AS month, count(*) AS n,
         sum(greatest(amount, 0)) AS money_in, sum(least(amount, 0)) AS money_out
  FROM t GROUP BY ALL
),
every_month AS (
  SELECT user_id, unnest(generate_series(min(month), (SELECT max(month) FROM m), INTERVAL 1 MONTH))::DATE AS month
  FROM m GROUP BY user_id
),
f AS (
  SELECT user_id, month, coalesce(n, 0) AS n_transactions, coalesce(money_in, 0) AS money_in, coalesce(money_out, 0) AS money_out
  FROM every_month LEFT JOIN m USING (user_id, month)
),
b AS (SELECT *, sum(money_in + money_out) OVER (PARTITION BY user_id ORDER BY month) AS closing FROM f)
SELECT user_id, month, n_transactions, closing - money_in - money_out AS opening, money_in, money_out, closing,
       0.19 * (money_in + money_out) AS tax
FROM b
