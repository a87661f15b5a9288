-- Violations of each declared table rule, over rows as stored.
SELECT * FROM (VALUES
  ('ledger_id_null', (SELECT count(*) FROM ledger WHERE id IS NULL)),
  ('ledger_id_repeat', (SELECT count(id) - count(DISTINCT id) FROM ledger)),
  ('ledger_user_unknown', (SELECT count(*) FROM ledger WHERE user_id IS NOT NULL
                           AND user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL))),
  ('accounts_id_null', (SELECT count(*) FROM accounts WHERE id IS NULL)),
  ('accounts_id_repeat', (SELECT count(id) - count(DISTINCT id) FROM accounts)),
  ('accounts_username_null', (SELECT count(*) FROM accounts WHERE username IS NULL)),
  ('accounts_username_long', (SELECT count(*) FROM accounts WHERE length(username) > 50)),
  ('accounts_password_hash_null', (SELECT count(*) FROM accounts WHERE password_hash IS NULL)),
  ('accounts_password_hash_long', (SELECT count(*) FROM accounts WHERE length(password_hash) > 100)),
  ('accounts_role_long', (SELECT count(*) FROM accounts WHERE length(role) > 20)),
  ('inserts_amount_invalid', (SELECT count(*) FROM ledger_inserts WHERE amount_text IS NOT NULL AND NOT (
      regexp_full_match(trim(amount_text, ' '), '-?[0-9]+(\.[0-9]{1,2})?')
      AND coalesce(abs(TRY_CAST(trim(amount_text, ' ') AS DECIMAL(38,2))) < 100000000, false)))),
  ('inserts_user_unknown', (SELECT count(*) FROM ledger_inserts WHERE user_id IS NOT NULL
                            AND user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)))
) AS t(rule, violations)
