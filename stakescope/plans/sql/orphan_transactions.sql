-- Distinct transactions whose non-null user names no account.
SELECT DISTINCT * FROM ledger
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
