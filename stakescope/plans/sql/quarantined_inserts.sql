-- Distinct insert lines that fail validation, with the reason.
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
)
SELECT batch_id, line_no, user_id, amount_text, received_at,
       CASE WHEN NOT ok_amount THEN 'bad_amount' ELSE 'unknown_user' END AS reason
FROM v WHERE NOT ok_amount OR NOT ok_user
