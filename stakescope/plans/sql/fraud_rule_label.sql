-- The generator's fraud rule (amount above 4500.00) beside the stored flag.
SELECT id, amount, is_fraud, coalesce(amount > 4500.00, false) AS rule_fraud
FROM (SELECT DISTINCT * FROM ledger)
