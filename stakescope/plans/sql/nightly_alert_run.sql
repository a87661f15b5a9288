-- Alerts on the transactions of three nightly loads, each judged against the ledger as it was after that load.
WITH f AS (
  SELECT 1 AS night, * FROM insert_file_1 UNION ALL SELECT 2, * FROM insert_file_2 UNION ALL SELECT 3, * FROM insert_file_3
),
l AS (
  SELECT *, trim(amount_text, ' ') AS core FROM f
  QUALIFY row_number() OVER (PARTITION BY batch_id, line_no ORDER BY night, arrival_id) = 1
),
added AS (
  SELECT night, (SELECT coalesce(max(id), 0) FROM ledger) + row_number() OVER (ORDER BY night, arrival_id) AS id, batch_id, line_no,
         user_id, TRY_CAST(core AS DECIMAL(10,2)) AS amount, coalesce(transaction_date, received_at) AS transaction_date
  FROM l
  WHERE (amount_text IS NULL OR (regexp_full_match(core, '-?[0-9]+(\.[0-9]{1,2})?')
                                 AND coalesce(abs(TRY_CAST(core AS DECIMAL(38,2))) < 100000000, false)))
    AND (user_id IS NULL OR user_id IN (SELECT id FROM accounts))
),
held AS (
  SELECT 0 AS loaded, id, NULL AS batch_id, NULL AS line_no, user_id, amount, transaction_date FROM (SELECT DISTINCT * FROM ledger)
  UNION ALL SELECT * FROM added
),
w AS (
  SELECT n.night, h.*, sum(amount) OVER p AS s, count(amount) OVER p AS c,
         avg(amount) OVER (PARTITION BY n.night) AS mean, stddev_samp(amount) OVER (PARTITION BY n.night) AS std
  FROM (VALUES (1), (2), (3)) n(night) JOIN held h ON h.loaded <= n.night
  WINDOW p AS (PARTITION BY n.night, user_id ORDER BY transaction_date ASC NULLS FIRST, id
               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
j AS (
  SELECT *, coalesce(abs(amount - mean) / nullif(std, 0) > 3, false) AS zscore,
         coalesce(c > 0 AND amount * c > 5 * s, false) AS spike, coalesce(amount > 4000, false) AS high
  FROM w WHERE loaded = night
)
SELECT night, id, batch_id, line_no, user_id, amount, transaction_date, zscore, spike, high
FROM j WHERE zscore OR spike OR high
