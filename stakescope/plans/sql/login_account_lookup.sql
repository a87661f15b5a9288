-- Every login attempt with each account of exactly the typed username.
SELECT a.attempt_id, c.id AS account_id, c.role
FROM login_attempts a LEFT JOIN accounts c ON a.username = c.username
