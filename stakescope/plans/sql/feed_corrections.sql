-- Reversals and bookings that bring each line from its first to its latest valid delivery.
WITH f AS (
  SELECT 1 AS file_no, * FROM insert_file_1 UNION ALL SELECT 2, * FROM insert_file_2 UNION ALL SELECT 3, * FROM insert_file_3
),
d AS (
  SELECT *, trim(amount_text, ' ') AS core,
         row_number() OVER (PARTITION BY batch_id, line_no ORDER BY file_no, arrival_id) AS place
  FROM f
),
valid AS (
  SELECT *, core::DECIMAL(10,2) AS amount FROM d
  WHERE regexp_full_match(core, '-?[0-9]+(\.[0-9]{1,2})?') AND abs(TRY_CAST(core AS DECIMAL(38,2))) < 100000000
    AND (user_id IS NULL OR user_id IN (SELECT id FROM accounts))
),
latest AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY batch_id, line_no ORDER BY place DESC) = 1),
changed AS (
  SELECT l.*, h.place IS NOT NULL AS is_held, h.user_id AS held_user, h.amount AS held_amount
  FROM latest l LEFT JOIN valid h ON l.batch_id = h.batch_id AND l.line_no = h.line_no AND h.place = 1
  WHERE h.place IS NULL OR l.user_id IS DISTINCT FROM h.user_id OR l.amount <> h.amount
),
entries AS (
  SELECT batch_id, line_no, 'booking' AS entry, user_id, amount, received_at FROM changed
  UNION ALL
  SELECT batch_id, line_no, 'reversal', held_user, -held_amount, received_at FROM changed WHERE is_held
)
SELECT batch_id, line_no, entry,
       (SELECT coalesce(max(id), 0) FROM ledger) + row_number() OVER (ORDER BY batch_id, line_no, entry) AS id,
       user_id, amount, received_at AS transaction_date
FROM entries
