-- Segment captions for the default centres 50, 500 and 5000.
WITH a AS (
  SELECT id, amount,
         CASE WHEN amount IS NOT NULL THEN ((amount > 275)::INT + (amount > 2750)::INT) END::INTEGER AS cluster
  FROM (SELECT DISTINCT * FROM ledger)
)
SELECT id, amount, cluster,
       CASE cluster WHEN 0 THEN 'Małe' WHEN 1 THEN 'Średnie' WHEN 2 THEN 'VIP/Podejrzenie' END AS tier
FROM a
