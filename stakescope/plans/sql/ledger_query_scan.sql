-- The user and amount of every ledger row, repeats included.
SELECT user_id, amount FROM ledger
