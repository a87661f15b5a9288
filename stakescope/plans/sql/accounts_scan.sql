-- Every account row as stored.
SELECT id, username, password_hash, role FROM accounts
