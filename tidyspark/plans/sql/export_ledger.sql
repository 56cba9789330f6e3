-- The exported warehouse ledger: every row and column unchanged.
SELECT * FROM ledger_target
