-- Accounts with the hash of the latest reset of their exact username.
WITH r AS (
  SELECT username, new_hash,
         row_number() OVER (PARTITION BY username ORDER BY requested_at DESC, reset_id DESC) AS rn
  FROM password_resets
)
SELECT a.id, a.username, coalesce(r.new_hash, a.password_hash) AS password_hash, a.role
FROM accounts a LEFT JOIN r ON a.username = r.username AND r.rn = 1
