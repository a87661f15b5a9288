-- Quarantined lines whose amount is clear but spelt differently, with ids after the ledger's largest id.
WITH l AS (
  SELECT * FROM ledger_inserts
  QUALIFY row_number() OVER (PARTITION BY batch_id, line_no
      ORDER BY received_at, user_id NULLS FIRST, amount_text NULLS FIRST, is_fraud NULLS FIRST, transaction_date NULLS FIRST) = 1
),
bad AS (
  SELECT *, regexp_replace(translate(amount_text, '０１２３４５６７８９', '0123456789'),
                           '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS outer_text
  FROM l
  WHERE NOT (regexp_full_match(trim(amount_text, ' '), '-?[0-9]+(\.[0-9]{1,2})?')
             AND coalesce(abs(TRY_CAST(trim(amount_text, ' ') AS DECIMAL(38,2))) < 100000000, false))
    AND (user_id IS NULL OR user_id IN (SELECT id FROM accounts))
),
core AS (
  SELECT *, CASE WHEN upper(left(outer_text, 3)) = 'PLN' THEN regexp_replace(outer_text[4:], '^[\s\x0b\x85\p{Z}]+', '')
                 WHEN upper(right(outer_text, 3)) = 'PLN' THEN regexp_replace(outer_text[:-4], '[\s\x0b\x85\p{Z}]+$', '')
                 ELSE outer_text END AS core
  FROM bad
),
plain AS (
  SELECT *, CASE
      WHEN regexp_full_match(core, '-?[0-9]+([.,][0-9]{1,2})?') THEN replace(core, ',', '.')
      WHEN regexp_full_match(core, '-?[0-9]{1,3}(,[0-9]{3})+\.[0-9]{1,2}') THEN replace(core, ',', '')
      WHEN regexp_full_match(core, '-?[0-9]{1,3}(\.[0-9]{3})+,[0-9]{1,2}') THEN replace(replace(core, '.', ''), ',', '.')
      WHEN regexp_full_match(core, '-?[0-9]{1,3}([ \x{a0}\x{202f}][0-9]{3})+[.,][0-9]{1,2}')
        THEN replace(regexp_replace(core, '[ \x{a0}\x{202f}]', '', 'g'), ',', '.')
    END AS amount
  FROM core
)
SELECT batch_id, line_no,
       (SELECT coalesce(max(id), 0) FROM ledger) + row_number() OVER (ORDER BY received_at, batch_id, line_no) AS id,
       user_id, amount_text, amount::DECIMAL(10,2) AS amount, coalesce(transaction_date, received_at) AS transaction_date,
       coalesce(is_fraud, false) AS is_fraud
FROM plain WHERE abs(TRY_CAST(amount AS DECIMAL(38,2))) < 100000000
