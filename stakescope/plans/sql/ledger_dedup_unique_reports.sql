-- The entries of the dashboard's four lists, each transaction counted once.
WITH t AS (SELECT DISTINCT * FROM ledger),
scored AS (
  SELECT t.*, abs(amount::DOUBLE - avg(amount::DOUBLE) OVER ()) / stddev_samp(amount::DOUBLE) OVER () AS value FROM t
),
outliers AS (
  SELECT *, row_number() OVER (ORDER BY value DESC, id) AS position FROM scored WHERE value > 3
),
history AS (
  SELECT *, sum(amount) OVER p AS s, count(amount) OVER p AS c FROM t
  WINDOW p AS (PARTITION BY user_id ORDER BY transaction_date NULLS FIRST, id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
spikes AS (
  SELECT *, s::DOUBLE / c AS value, row_number() OVER (ORDER BY amount DESC, id) AS position FROM history WHERE c > 0 AND amount * c > 5 * s
),
sums AS (
  SELECT user_id, stddev_samp(amount::DOUBLE) AS value, count(amount)::HUGEINT AS n,
         sum((amount * 100)::HUGEINT)::HUGEINT AS total, sum((amount * 100)::HUGEINT * (amount * 100)::HUGEINT)::HUGEINT AS squares
  FROM t GROUP BY user_id
),
parts AS (SELECT *, n * squares - total * total AS above, nullif(n * (n - 1), 0) AS below FROM sums),
volatility AS (
  SELECT *, row_number() OVER (ORDER BY above // below DESC NULLS LAST, (above % below) * 1000000000000000000 // below DESC NULLS LAST,
                               user_id NULLS LAST) AS position FROM parts
),
page AS (SELECT *, row_number() OVER (ORDER BY id) AS position FROM t)
SELECT 'outliers' AS "view", position, id, user_id, amount, value FROM outliers WHERE position <= 50
UNION ALL SELECT 'spikes', position, id, user_id, amount, value FROM spikes WHERE position <= 100
UNION ALL SELECT 'volatility', position, NULL, user_id, NULL, value FROM volatility
UNION ALL SELECT 'page', position, id, user_id, amount, NULL FROM page WHERE position <= 25
