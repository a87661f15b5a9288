-- Insert lines with the omitted date (insert time) and fraud flag (false) filled in.
SELECT batch_id, line_no, user_id, amount_text, coalesce(is_fraud, false) AS is_fraud,
       coalesce(transaction_date, received_at) AS transaction_date, received_at
FROM ledger_inserts
