-- Nearest of the default centres 50, 500 and 5000; midpoints 275 and 2750 go low.
SELECT id, amount,
       CASE WHEN amount IS NOT NULL THEN ((amount > 275)::INT + (amount > 2750)::INT) END::INTEGER AS cluster
FROM (SELECT DISTINCT * FROM ledger)
