-- Every ledger row as stored.
SELECT id, user_id, amount, transaction_date, is_fraud FROM ledger
