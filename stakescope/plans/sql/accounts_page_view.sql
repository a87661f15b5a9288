-- The first 20 accounts in id order.
SELECT id, username, password_hash, role FROM accounts ORDER BY id LIMIT 20
