-- One row per transaction id.
SELECT DISTINCT * FROM ledger
