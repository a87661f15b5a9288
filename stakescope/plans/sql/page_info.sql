-- Totals and the row range of page 1 of 25 rows.
WITH n AS (SELECT count(DISTINCT id)::BIGINT AS total_rows FROM ledger)
SELECT total_rows, ceil(total_rows / 25.0)::BIGINT AS total_pages, 1::BIGINT AS start_idx,
       least(25, total_rows)::BIGINT AS end_idx
FROM n
