-- Every row of both extracts, with the reason why it is refused.
WITH a AS (
  SELECT id, CASE WHEN username IS NULL THEN 'username_null' WHEN length(username) > 50 THEN 'username_long'
                  WHEN length(password_hash) > 100 THEN 'password_hash_long' WHEN length(role) > 20 THEN 'role_long' END AS reason
  FROM accounts
)
SELECT 'accounts' AS source, id, reason FROM a
UNION ALL
SELECT 'ledger', id, CASE WHEN user_id NOT IN (SELECT id FROM a WHERE reason IS NULL) THEN 'user_unknown' END
FROM (SELECT DISTINCT id, user_id FROM ledger)
