-- Every headline figure of the dashboard in one row.
WITH t AS (SELECT DISTINCT * FROM ledger),
s AS (SELECT count(*)::BIGINT AS total_rows, count(amount)::BIGINT AS n_amounts,
             sum(amount)::DOUBLE / nullif(count(amount), 0) AS mean, stddev_samp(amount::DOUBLE) AS std,
             count(*) FILTER (WHERE amount > 4000.00)::BIGINT AS n_above,
             avg(amount::DOUBLE * 0.19) AS avg_tax, sum(amount::DOUBLE * 0.19) AS total_tax FROM t),
w AS (
  SELECT t.*, sum(amount) OVER p AS sm, count(amount) OVER p AS c
  FROM t
  WINDOW p AS (PARTITION BY user_id ORDER BY transaction_date ASC NULLS FIRST, id
               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
f AS (SELECT count(*) FILTER (WHERE c > 0 AND amount * c > 5 * sm)::BIGINT AS n_spikes,
             count(*) FILTER (WHERE std <> 0 AND abs(amount::DOUBLE - mean) / std > 3)::BIGINT AS n_outliers
      FROM w, s)
SELECT total_rows, n_amounts, mean, std, n_outliers, n_spikes, n_above, avg_tax, total_tax,
       ceil(total_rows / 25.0)::BIGINT AS total_pages
FROM s, f
