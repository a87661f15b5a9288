-- Spikes that appear or disappear when the lines of three files are loaded.
WITH f AS (
  SELECT 1 AS file_no, * FROM insert_file_1 UNION ALL SELECT 2, * FROM insert_file_2 UNION ALL SELECT 3, * FROM insert_file_3
),
l AS (
  SELECT *, trim(amount_text, ' ') AS core FROM f
  QUALIFY row_number() OVER (PARTITION BY batch_id, line_no ORDER BY file_no, arrival_id) = 1
),
t AS (SELECT DISTINCT * FROM ledger),
added AS (
  SELECT (SELECT coalesce(max(id), 0) FROM ledger) + row_number() OVER (ORDER BY file_no, arrival_id) AS id, user_id,
         TRY_CAST(core AS DECIMAL(10,2)) AS amount, coalesce(transaction_date, received_at) AS transaction_date
  FROM l
  WHERE (amount_text IS NULL OR (regexp_full_match(core, '-?[0-9]+(\.[0-9]{1,2})?')
                                 AND coalesce(abs(TRY_CAST(core AS DECIMAL(38,2))) < 100000000, false)))
    AND (user_id IS NULL OR user_id IN (SELECT id FROM accounts))
),
every_row AS (
  SELECT false AS later, id, user_id, amount, transaction_date FROM t
  UNION ALL SELECT true, id, user_id, amount, transaction_date FROM t
  UNION ALL SELECT true, * FROM added
),
w AS (
  SELECT *, sum(amount) OVER p AS s, count(amount) OVER p AS c
  FROM every_row
  WINDOW p AS (PARTITION BY later, user_id ORDER BY transaction_date ASC NULLS FIRST, id
               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
j AS (SELECT *, coalesce(c > 0 AND amount * c > 5 * s, false) AS spike, CASE WHEN c > 0 THEN s::DOUBLE / c END AS average FROM w)
SELECT a.id, a.user_id, a.amount, a.transaction_date, CASE WHEN a.spike THEN 'new' ELSE 'gone' END AS change,
       b.average AS avg_before, a.average AS avg_after
FROM (SELECT * FROM j WHERE later) a LEFT JOIN (SELECT * FROM j WHERE NOT later) b ON a.id = b.id
WHERE a.spike <> coalesce(b.spike, false)
