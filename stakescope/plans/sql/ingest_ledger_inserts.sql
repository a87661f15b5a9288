-- Accepted distinct insert lines with defaults and ids after the ledger's largest id.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, line_no
      ORDER BY received_at, user_id NULLS FIRST, amount_text NULLS FIRST, is_fraud NULLS FIRST,
               transaction_date NULLS FIRST) AS rn
  FROM ledger_inserts
),
l AS (SELECT *, trim(amount_text, ' ') AS core FROM r WHERE rn = 1),
v AS (
  SELECT *,
    amount_text IS NULL OR (regexp_full_match(core, '-?[0-9]+(\.[0-9]{1,2})?')
                            AND coalesce(abs(TRY_CAST(core AS DECIMAL(38,2))) < 100000000, false)) AS ok_amount,
    user_id IS NULL OR user_id IN (SELECT id FROM accounts WHERE id IS NOT NULL) AS ok_user
  FROM l
),
m AS (SELECT coalesce(max(id), 0) AS max_id FROM ledger)
SELECT batch_id, line_no,
       (max_id + row_number() OVER (ORDER BY received_at, batch_id, line_no))::BIGINT AS id,
       user_id, TRY_CAST(core AS DECIMAL(10,2)) AS amount,
       coalesce(transaction_date, received_at) AS transaction_date,
       coalesce(is_fraud, false) AS is_fraud
FROM v, m WHERE ok_amount AND ok_user
