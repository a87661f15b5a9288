-- One alert per distinct transaction above 4000.00.
SELECT DISTINCT id, user_id, amount, transaction_date FROM ledger WHERE amount > 4000.00
