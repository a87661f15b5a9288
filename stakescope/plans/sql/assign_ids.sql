-- Dense new ids for distinct insert lines after the ledger's largest id.
WITH l AS (SELECT batch_id, line_no, min(received_at) AS received_at FROM ledger_inserts GROUP BY batch_id, line_no),
m AS (SELECT coalesce(max(id), 0) AS max_id FROM ledger)
SELECT batch_id, line_no, (max_id + row_number() OVER (ORDER BY received_at, batch_id, line_no))::BIGINT AS id
FROM l, m
